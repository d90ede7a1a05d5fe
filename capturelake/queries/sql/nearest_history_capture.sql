SELECT c.crawl_id, c.url, c.captured_at, h.captured_at AS nearest_at, h.url AS nearest_url,
       trunc((epoch_us(h.captured_at) - epoch_us(c.captured_at)) / 1000000)::BIGINT AS gap_seconds
FROM (SELECT DISTINCT crawl_id, url, captured_at, urlkey FROM {{keyed_crawl_captures}} WHERE captured_at IS NOT NULL) c
LEFT JOIN (SELECT * FROM history_captures WHERE captured_at IS NOT NULL) h USING (urlkey)
QUALIFY row_number() OVER (
    PARTITION BY c.crawl_id, c.url, c.captured_at
    ORDER BY abs(epoch_us(h.captured_at) - epoch_us(c.captured_at)), h.captured_at, h.url
) = 1
