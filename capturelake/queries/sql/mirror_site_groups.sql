WITH RECURSIVE served AS (
    SELECT DISTINCT split_part(urlkey, ')', 1) AS site, digest FROM history_captures
    WHERE statuscode = 200 AND mimetype = 'text/html' AND digest NOT IN ('', '-')
), ties AS (
    SELECT DISTINCT a.site AS near, b.site AS far FROM served a JOIN served b USING (digest)
), reached(site, other) AS (
    SELECT near, far FROM ties UNION SELECT site, far FROM reached JOIN ties ON other = near
)
SELECT site, min(other) AS group_site, count(*) AS group_size FROM reached GROUP BY site
