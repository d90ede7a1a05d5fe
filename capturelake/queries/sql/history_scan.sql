SELECT url, captured_at, urlkey, mimetype, statuscode, digest, length,
       year(captured_at AT TIME ZONE 'UTC')::INT AS year, month(captured_at AT TIME ZONE 'UTC')::INT AS month,
       strftime(captured_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS time_digits
FROM history_captures
