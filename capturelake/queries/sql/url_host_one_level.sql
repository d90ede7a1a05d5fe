SELECT urlkey, captured_at, url, mimetype, statuscode, digest, length
FROM history_captures
WHERE starts_with(urlkey, 'example,portal)') AND url NOT LIKE '%://%/%/%'
