SELECT as_of, urlkey, captured_at, url, statuscode, digest
FROM history_captures
JOIN (SELECT make_timestamptz(unnest([2015, 2020, 2025]), 1, 1, 0, 0, 0, 'UTC') AS as_of) ON captured_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, urlkey ORDER BY captured_at DESC, url, digest, statuscode) = 1
