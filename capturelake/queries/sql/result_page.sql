SELECT row_number() OVER (ORDER BY urlkey, captured_at, url, digest) - 200 AS row_no, urlkey, captured_at, url, digest
FROM history_captures
WHERE regexp_matches(urlkey, '^example,portal[),:]')
QUALIFY row_no BETWEEN 1 AND 100
