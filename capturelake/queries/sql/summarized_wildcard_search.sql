SELECT 'url' AS field, urlkey, captured_at, url, digest FROM history_captures WHERE url LIKE '%forge.example/%'
UNION ALL
SELECT 'urlkey', urlkey, captured_at, url, digest FROM history_captures WHERE urlkey LIKE '%/jobs/%apply'
