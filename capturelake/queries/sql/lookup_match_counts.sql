WITH urls AS (
    SELECT lookup_id, url_pattern,
           CASE WHEN url_pattern LIKE '*.%' THEN 'domain' WHEN url_pattern LIKE '%*' THEN 'prefix' ELSE 'exact' END
               AS scope,
           CASE scope WHEN 'domain' THEN url_pattern[3:] WHEN 'prefix' THEN url_pattern[:-2] ELSE url_pattern END AS url
    FROM history_lookups WHERE url_pattern NOT IN ('', '*')
), asked AS (
    SELECT lookup_id, url_pattern, scope, urlkey AS k, split_part(urlkey, ')', 1) AS s
    FROM urls JOIN {{url_keys}} USING (url)
)
SELECT lookup_id, scope, count(urlkey) AS captures, count(DISTINCT urlkey) AS pages,
       min(captured_at) AS first_at, max(captured_at) AS last_at
FROM asked
LEFT JOIN history_captures ON k IS NOT NULL AND CASE
    WHEN scope = 'exact' THEN urlkey = k
    WHEN scope = 'domain' THEN starts_with(urlkey, s) AND urlkey[length(s) + 1] IN (')', ',', ':')
    WHEN url_pattern LIKE '%/*' AND k NOT LIKE '%/' THEN starts_with(urlkey || '/', k || '/')
    ELSE starts_with(urlkey, k) END
GROUP BY lookup_id, scope
