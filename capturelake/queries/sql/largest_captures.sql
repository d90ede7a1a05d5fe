SELECT row_number() OVER (ORDER BY length DESC, urlkey, captured_at, url, digest)::INT AS place,
       length, urlkey, captured_at, url, digest
FROM history_captures
WHERE length IS NOT NULL
QUALIFY place <= 100
