SELECT crawl_id, url, captured_at, statuscode,
       CASE WHEN statuscode = 200 THEN 'Success' WHEN statuscode >= 400 THEN 'Error' ELSE 'Other' END AS status_category
FROM crawl_captures
