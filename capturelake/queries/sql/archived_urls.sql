SELECT DISTINCT split_part(urlkey, ')', 1) AS site, url
FROM history_captures
WHERE statuscode = 200 AND year(captured_at AT TIME ZONE 'UTC') BETWEEN 2020 AND 2024
