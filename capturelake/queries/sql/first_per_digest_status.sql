SELECT digest, statuscode, urlkey, captured_at, url
FROM history_captures
QUALIFY row_number() OVER (PARTITION BY digest, statuscode ORDER BY urlkey, captured_at, url, digest) = 1
