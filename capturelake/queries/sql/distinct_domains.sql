SELECT DISTINCT regexp_extract(url, 'https?://([^/]+)', 1) AS domain
FROM history_captures
WHERE statuscode = 200 AND regexp_matches(urlkey, '^test[),:]')
