WITH tried AS (
    SELECT url, captured_at, count(DISTINCT (fetch_id, attempt)) AS tries,
           bool_or(attempt = 1 AND NOT regexp_matches(
               failure, '503|504|Service Unavailable|Gateway Timeout|connection|timeout')) AS refused
    FROM fetch_attempts GROUP BY url, captured_at
)
SELECT url, captured_at,
       'https://history.example/web/' || strftime(captured_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') || 'id_/' || url
           AS replay_url,
       coalesce(tries, 0) AS earlier_tries
FROM (SELECT DISTINCT url, captured_at FROM history_captures WHERE statuscode = 200 AND captured_at IS NOT NULL)
ANTI JOIN replay_bodies USING (url, captured_at)
LEFT JOIN tried USING (url, captured_at)
WHERE url <> '' AND refused IS NOT TRUE
