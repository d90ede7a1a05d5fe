SELECT crawl_id, statuscode, mimetype, count(*) AS captures,
       sum(count(*)) OVER (PARTITION BY crawl_id)::BIGINT AS crawl_total
FROM crawl_captures
GROUP BY crawl_id, statuscode, mimetype
