WITH urls AS (SELECT url FROM crawl_captures)
SELECT * FROM crawl_captures JOIN {{url_keys}} USING (url)
