SELECT url, captured_at, mimetype, statuscode, digest, filename, byte_offset, length, crawl_id
FROM {{keyed_crawl_captures}}
WHERE regexp_matches(urlkey, '^example,portal[),:]')
  AND crawl_id IN ('CRAWL-2024-31', 'CRAWL-2024-44') AND statuscode = 200 AND mimetype = 'text/html'
