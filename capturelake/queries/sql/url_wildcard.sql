SELECT crawl_id, url, captured_at, statuscode
FROM crawl_captures
WHERE regexp_replace(url, '^https?://', '') LIKE '%/docs/%.htm_'
