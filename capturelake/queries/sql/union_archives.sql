SELECT 'history' AS archive, NULL::VARCHAR AS crawl_id, urlkey, captured_at, url, mimetype, statuscode, digest, length
FROM history_captures
UNION ALL
SELECT 'crawl', crawl_id, urlkey, captured_at, url, mimetype, statuscode, digest, length
FROM {{keyed_crawl_captures}}
