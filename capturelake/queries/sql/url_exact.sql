SELECT urlkey, captured_at, url, mimetype, statuscode, digest, length
FROM history_captures
WHERE urlkey = 'example,portal)/about'
  AND captured_at > TIMESTAMPTZ '2018-01-01 00:00:00+00' AND captured_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
