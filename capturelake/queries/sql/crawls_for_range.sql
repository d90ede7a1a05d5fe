SELECT DISTINCT l.lookup_id, c.crawl_id
FROM crawl_lookups l
JOIN {{crawl_catalog_load}} c
  ON coalesce(coalesce(c.to_ts, to_timestamp(0)) >= l.from_ts, true)
 AND coalesce(coalesce(c.from_ts, to_timestamp(0)) <= l.to_ts, true)
WHERE l.from_ts IS NOT NULL OR l.to_ts IS NOT NULL
