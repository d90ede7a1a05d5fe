-- The key of each distinct url of a relation named urls.
SELECT url,
       CASE WHEN host <> '' THEN
           array_to_string(list_reverse(string_split(host, '.')), ',')
           || CASE WHEN port = default_port THEN '' ELSE port END || ')'
           || coalesce(nullif(regexp_replace(path, '/$', ''), ''), '/')
           || CASE WHEN query = '' THEN '' ELSE '?' || array_to_string(list_sort(string_split(query, '&')), '&') END
       END AS urlkey
FROM (
    SELECT url,
           regexp_replace(split_part(lower(url), '#', 1), '^[a-z][a-z0-9+.-]*://', '') AS rest,
           CASE WHEN lower(url) LIKE 'https://%' THEN ':443' ELSE ':80' END AS default_port,
           regexp_replace(regexp_extract(rest, '^[^/?]*'), '(?s)^.*@', '') AS authority,
           regexp_extract(authority, ':[0-9]+$') AS port,
           regexp_replace(regexp_replace(authority, ':[0-9]+$', ''), '^www[0-9]*\.', '') AS host,
           regexp_extract(rest, '^[^/?]*([^?]*)', 1) AS path,
           regexp_extract(rest, '(?s)\?(.*)', 1) AS query
    FROM (SELECT DISTINCT url FROM urls)
)
