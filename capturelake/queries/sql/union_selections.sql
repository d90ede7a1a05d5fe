SELECT 'missing' AS selection, crawl_id, url, captured_at, statuscode FROM crawl_captures WHERE statuscode = 404
UNION ALL
SELECT 'plain_http', crawl_id, url, captured_at, statuscode FROM crawl_captures WHERE url LIKE 'http://%'
