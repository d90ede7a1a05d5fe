SELECT split_part(urlkey, ')', 1) AS site,
       count(*) FILTER (c IS NULL) AS history_only, count(*) FILTER (h IS NULL) AS crawl_only,
       count(*) FILTER (h AND c) AS in_both
FROM (SELECT DISTINCT urlkey, true AS h FROM history_captures)
FULL JOIN (SELECT DISTINCT urlkey, true AS c FROM {{keyed_crawl_captures}} WHERE urlkey IS NOT NULL) USING (urlkey)
GROUP BY 1
