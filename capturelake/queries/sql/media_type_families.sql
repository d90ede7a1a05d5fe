SELECT urlkey, captured_at, url, mimetype, statuscode, digest, length
FROM history_captures
WHERE (mimetype LIKE 'text/%' OR regexp_full_match(mimetype, 'application/(.*\+)?(xml|json)'))
  AND mimetype NOT LIKE '%html%' AND statuscode::VARCHAR LIKE '2__'
