SELECT urlkey, captured_at, url, mimetype, statuscode, digest, length
FROM history_captures
WHERE (urlkey = 'example,portal)/docs' OR urlkey LIKE 'example,portal)/docs/%')
  AND statuscode = 200 AND mimetype <> 'application/pdf'
