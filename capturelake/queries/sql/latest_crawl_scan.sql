SELECT url, captured_at, mimetype, statuscode, digest, filename, byte_offset, length, crawl_id
FROM crawl_captures
WHERE crawl_id = (SELECT crawl_id FROM {{crawl_catalog_load}} WHERE is_latest)
