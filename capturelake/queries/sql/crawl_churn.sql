WITH steps AS (
    SELECT crawl_id AS later, lag(crawl_id) OVER (ORDER BY crawl_id) AS earlier
    FROM (SELECT DISTINCT crawl_id FROM crawl_captures) QUALIFY earlier IS NOT NULL
), held AS (
    SELECT crawl_id, urlkey, digest FROM {{keyed_crawl_captures}}
    WHERE urlkey IS NOT NULL AND statuscode = 200 AND digest NOT IN ('', '-')
    QUALIFY row_number() OVER (PARTITION BY crawl_id, urlkey ORDER BY captured_at DESC, digest) = 1
)
SELECT later AS crawl_id, split_part(urlkey, ')', 1) AS site, earlier AS previous_crawl_id,
       count(*) FILTER (was IS NULL) AS added, count(*) FILTER (now IS NULL) AS dropped,
       count(*) FILTER (now <> was) AS changed, count(*) FILTER (now = was) AS unchanged
FROM (SELECT later, earlier, urlkey, digest AS now FROM held JOIN steps ON crawl_id = later)
FULL JOIN (SELECT later, earlier, urlkey, digest AS was FROM held JOIN steps ON crawl_id = earlier)
    USING (later, earlier, urlkey)
GROUP BY ALL
