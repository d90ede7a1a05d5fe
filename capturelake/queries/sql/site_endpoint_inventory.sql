WITH both_archives AS (
    SELECT urlkey, url, captured_at, statuscode FROM history_captures
    UNION ALL SELECT urlkey, url, captured_at, statuscode FROM {{keyed_crawl_captures}}
), split AS (
    SELECT *, split_part(urlkey, ')', 1) AS site, substr(urlkey, instr(urlkey, ')') + 1) AS rest
    FROM both_archives WHERE contains(urlkey, ')')
), parsed AS (
    SELECT *, array_to_string([CASE WHEN regexp_matches(segment, '[0-9]') THEN '{id}' ELSE segment END
                               FOR segment IN string_split(split_part(rest, '?', 1), '/')], '/') AS template,
           [split_part(part, '=', 1)
            FOR part IN string_split(substr(rest, length(split_part(rest, '?', 1)) + 2), '&')] AS names
    FROM split
)
SELECT site, template, list_sort([name FOR name IN list_distinct(flatten(list(names))) IF name != '']) AS parameters,
       count(DISTINCT urlkey) AS pages, min(captured_at) AS first_at, max(captured_at) AS last_at,
       first(url ORDER BY captured_at DESC NULLS LAST, url) FILTER (statuscode = 200) AS example_url
FROM parsed GROUP BY site, template
