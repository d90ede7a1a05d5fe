SELECT urlkey, year(captured_at AT TIME ZONE 'UTC')::INT AS year, captured_at, length, digest
FROM history_captures
WHERE statuscode = 200 AND captured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY urlkey, year ORDER BY captured_at, url, digest, length) = 1
