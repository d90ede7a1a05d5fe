SELECT left(urlkey, 6) AS key_prefix, urlkey, captured_at, url, digest
FROM history_captures
QUALIFY row_number() OVER (PARTITION BY key_prefix ORDER BY urlkey, captured_at, url, digest) = 1
