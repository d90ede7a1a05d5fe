SELECT split_part(urlkey, ')', 1) AS site, date_trunc('month', captured_at AT TIME ZONE 'UTC')::DATE AS month_start,
       count(*) AS captures, count(*) FILTER (statuscode >= 400) AS errors,
       coalesce(sum(length), 0)::BIGINT AS total_length
FROM history_captures
WHERE captured_at IS NOT NULL
GROUP BY ALL
