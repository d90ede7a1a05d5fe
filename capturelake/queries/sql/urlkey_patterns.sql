SELECT urlkey, captured_at, url, digest
FROM history_captures
WHERE urlkey LIKE '%apply' AND regexp_matches(urlkey, '/jobs/[^/]*[0-9]')
  AND NOT contains(urlkey, '?') AND NOT contains(urlkey, '/test-')
