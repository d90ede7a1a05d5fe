SELECT urlkey, captured_at, lead(captured_at) OVER (PARTITION BY urlkey ORDER BY captured_at) AS next_at,
       (epoch_us(next_at) - epoch_us(captured_at)) // 1000000 AS gap_seconds
FROM (SELECT DISTINCT urlkey, captured_at FROM history_captures WHERE captured_at IS NOT NULL)
