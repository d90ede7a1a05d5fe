SELECT urlkey, year(captured_at AT TIME ZONE 'UTC')::INT AS year, month(captured_at AT TIME ZONE 'UTC')::INT AS month,
       captured_at, url, digest
FROM history_captures
WHERE captured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY urlkey, year, month ORDER BY captured_at, url, digest) = 1
