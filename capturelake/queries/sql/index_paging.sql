SELECT n // 100 * 100 AS skip_rows, count(*) AS captures,
       first(urlkey ORDER BY n) AS first_urlkey, first(captured_at ORDER BY n) AS first_at,
       last(urlkey ORDER BY n) AS last_urlkey, last(captured_at ORDER BY n) AS last_at
FROM (SELECT *, row_number() OVER (ORDER BY urlkey, captured_at, url, digest) - 1 AS n FROM history_captures)
GROUP BY 1
