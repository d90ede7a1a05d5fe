SELECT crawl_id, url, captured_at, statuscode
FROM crawl_captures
WHERE regexp_full_match(url, 'https?://[^/]+/') AND NOT regexp_full_match(url, '.*://www[0-9]*\..*')
