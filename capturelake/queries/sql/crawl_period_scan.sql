WITH period AS (SELECT TIMESTAMPTZ '2024-05-01 00:00:00+00' AS lo, TIMESTAMPTZ '2024-10-31 23:59:59+00' AS hi),
touching AS (
    SELECT crawl_id FROM {{crawl_catalog_load}}, period
    WHERE coalesce(to_ts, to_timestamp(0)) >= lo AND coalesce(from_ts, to_timestamp(0)) <= hi
)
SELECT url, captured_at, mimetype, statuscode, digest, filename, byte_offset, length, crawl_id
FROM crawl_captures, period
WHERE captured_at BETWEEN lo AND hi
  AND CASE WHEN EXISTS (FROM touching) THEN crawl_id IN (FROM touching)
           ELSE crawl_id = (SELECT crawl_id FROM {{crawl_catalog_load}} WHERE is_latest) END
