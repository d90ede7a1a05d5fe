WITH daily AS (
    SELECT urlkey, captured_at, url, digest, (captured_at AT TIME ZONE 'UTC')::DATE AS day
    FROM history_captures
    WINDOW w AS (PARTITION BY urlkey ORDER BY captured_at, url, digest)
    QUALIFY row_number() OVER w = 1 OR day IS DISTINCT FROM lag(day) OVER w
)
SELECT urlkey, captured_at, url, digest
FROM daily
WINDOW v AS (PARTITION BY urlkey ORDER BY captured_at)
QUALIFY row_number() OVER v = 1 OR digest IS DISTINCT FROM lag(digest) OVER v
