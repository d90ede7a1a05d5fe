SELECT urlkey, captured_at, digest,
       lag(captured_at) OVER v AS previous_at, lag(digest) OVER v AS previous_digest
FROM (
    SELECT * FROM history_captures WHERE statuscode = 200 AND captured_at IS NOT NULL AND digest NOT IN ('', '-')
    WINDOW w AS (
        PARTITION BY urlkey ORDER BY loaded_at, captured_at, digest ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY coalesce(captured_at > max(captured_at) OVER w, true)
)
WINDOW v AS (PARTITION BY urlkey ORDER BY captured_at)
QUALIFY digest <> previous_digest
