SELECT urlkey, captured_at, url, digest
FROM history_captures
WINDOW w AS (ORDER BY urlkey, captured_at, url, digest)
QUALIFY row_number() OVER w = 1 OR digest IS DISTINCT FROM lag(digest) OVER w
