WITH firsts AS (
    SELECT statuscode, url, row_number() OVER (PARTITION BY statuscode ORDER BY url)::INT AS n
    FROM crawl_captures QUALIFY n <= 100
)
SELECT ok.n AS ok_no, ok.url AS ok_url, missing.n AS missing_no, missing.url AS missing_url
FROM firsts ok JOIN firsts missing ON ok.statuscode = 200 AND missing.statuscode = 404
