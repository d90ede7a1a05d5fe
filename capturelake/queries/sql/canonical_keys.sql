WITH urls AS (SELECT url FROM crawl_captures UNION SELECT url FROM pages)
SELECT url, urlkey, split_part(urlkey, ')', 1) AS site FROM {{url_keys}} WHERE url IS NOT NULL
