SELECT urlkey, year(captured_at AT TIME ZONE 'UTC')::INT AS year, count(*) AS snapshot_count
FROM history_captures
WHERE statuscode = 200
GROUP BY ALL
