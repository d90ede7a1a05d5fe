WITH seen AS (
    SELECT urlkey, captured_at, min(digest) AS digest FROM history_captures
    WHERE captured_at IS NOT NULL AND digest NOT IN ('', '-') AND (statuscode = 200 OR mimetype = 'warc/revisit')
    GROUP BY urlkey, captured_at
), marked AS (
    SELECT *, digest IS DISTINCT FROM lag(digest) OVER (PARTITION BY urlkey ORDER BY captured_at) AS is_new FROM seen
), versions AS (
    SELECT urlkey, version_no, digest,
           min(captured_at) AS valid_from, max(captured_at) AS last_seen, count(*) AS sightings
    FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY urlkey ORDER BY captured_at)::BIGINT AS version_no FROM marked)
    GROUP BY ALL
)
SELECT urlkey, version_no, digest, valid_from, last_seen,
       lead(valid_from) OVER (PARTITION BY urlkey ORDER BY version_no) AS valid_to, sightings
FROM versions
