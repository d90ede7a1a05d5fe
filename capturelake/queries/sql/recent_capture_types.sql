SELECT mimetype, count(*) AS captures
FROM (
    SELECT mimetype FROM history_captures WHERE statuscode = 200 AND captured_at IS NOT NULL
    ORDER BY captured_at DESC, urlkey, url, mimetype LIMIT 100
)
GROUP BY mimetype
