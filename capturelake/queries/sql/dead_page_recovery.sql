WITH instants AS (
    SELECT urlkey, captured_at, statuscode, url FROM history_captures WHERE captured_at IS NOT NULL AND statuscode > 0
    QUALIFY row_number() OVER (PARTITION BY urlkey, captured_at ORDER BY statuscode, url) = 1
), ends AS (
    SELECT urlkey, arg_max(statuscode, captured_at) AS last_status,
           max(captured_at) FILTER (statuscode = 200) AS last_good_at,
           arg_max(url, captured_at) FILTER (statuscode = 200) AS good_url
    FROM instants GROUP BY urlkey
)
SELECT urlkey, last_status, last_good_at, min(captured_at) AS gone_since,
       'https://history.example/web/' || strftime(last_good_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') || 'id_/' || good_url
           AS replay_url
FROM ends JOIN instants USING (urlkey)
WHERE last_status IN (404, 410) AND statuscode IN (404, 410) AND captured_at > last_good_at
GROUP BY urlkey, last_status, last_good_at, good_url
