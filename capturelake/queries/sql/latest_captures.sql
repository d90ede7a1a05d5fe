SELECT urlkey, row_number() OVER (PARTITION BY urlkey ORDER BY captured_at DESC, url, digest)::INT AS recency,
       captured_at, url, digest
FROM history_captures
WHERE statuscode = 200 AND captured_at IS NOT NULL
QUALIFY recency <= 5
