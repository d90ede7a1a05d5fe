SELECT urlkey, captured_at, url, mimetype, statuscode, digest, length
FROM history_captures
WHERE statuscode IN (200, 301, 302) AND mimetype IN ('text/html', 'text/plain', 'application/json')
