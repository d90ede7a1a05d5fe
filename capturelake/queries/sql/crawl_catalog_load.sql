WITH newest AS (SELECT json_extract(arg_max(catalog_json, fetched_at), '$[*]') AS entries FROM catalog_fetches),
listed AS (SELECT unnest(entries) AS entry, generate_subscripts(entries, 1) AS n FROM newest)
SELECT (row_number() OVER (ORDER BY n) - 1)::INT AS pos,
       entry ->> 'id' AS crawl_id,
       coalesce(entry ->> 'name', '') AS name,
       try_strptime(left(entry ->> 'from', 19), '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC' AS from_ts,
       try_strptime(left(entry ->> 'to', 19), '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC' AS to_ts,
       row_number() OVER (ORDER BY n) = 1 AS is_latest
FROM listed
WHERE (entry ->> 'id') <> ''
