SELECT year(captured_at AT TIME ZONE 'UTC')::INT AS year, urlkey, captured_at, url, digest
FROM history_captures
WHERE regexp_matches(urlkey, '^example,portal[),:]')
QUALIFY row_number() OVER (PARTITION BY year ORDER BY urlkey, captured_at, url, digest) = 1
