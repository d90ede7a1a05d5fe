WITH revisits AS (
    SELECT DISTINCT urlkey, captured_at, digest FROM history_captures
    WHERE mimetype = 'warc/revisit' AND captured_at IS NOT NULL AND digest NOT IN ('', '-')
), originals AS (
    SELECT * FROM history_captures WHERE statuscode > 0 AND mimetype IS DISTINCT FROM 'warc/revisit'
)
SELECT r.urlkey, r.captured_at, r.digest, o.captured_at AS original_at, o.url AS original_url,
       o.statuscode AS original_status, o.mimetype AS original_type
FROM revisits r
LEFT JOIN originals o ON o.urlkey = r.urlkey AND o.digest = r.digest AND o.captured_at <= r.captured_at
QUALIFY row_number() OVER (
    PARTITION BY r.urlkey, r.captured_at, r.digest ORDER BY o.captured_at DESC, o.url, o.statuscode, o.mimetype
) = 1
