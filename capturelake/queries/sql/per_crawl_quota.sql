SELECT crawl_id, row_number() OVER (PARTITION BY crawl_id ORDER BY urlkey, captured_at, url, digest)::INT AS row_no,
       url, captured_at, digest
FROM {{keyed_crawl_captures}}
QUALIFY row_no <= (SELECT ceil(100 / count(DISTINCT crawl_id)) FROM crawl_captures)
