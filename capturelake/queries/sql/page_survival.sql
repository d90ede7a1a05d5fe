WITH lives AS (
    SELECT urlkey, min(captured_at) FILTER (statuscode = 200) AS born, max(captured_at) AS last_seen
    FROM history_captures WHERE statuscode > 0 GROUP BY urlkey HAVING born IS NOT NULL
), ends AS (
    SELECT year(born AT TIME ZONE 'UTC') AS cohort, gone_since IS NOT NULL AS has_died,
           (epoch_us(coalesce(gone_since, last_seen)) - epoch_us(born)) // (365 * 86400000000) AS age
    FROM lives LEFT JOIN {{dead_page_recovery}} USING (urlkey)
), years AS (
    SELECT cohort::INTEGER AS cohort, age_years::INTEGER AS age_years, count(*) AS at_risk,
           count(*) FILTER (age = age_years AND has_died) AS died,
           count(*) FILTER (age = age_years AND NOT has_died) AS censored
    FROM (SELECT *, unnest(range(age + 1)) AS age_years FROM ends) GROUP BY ALL
)
SELECT * EXCLUDE (shares), list_reduce(shares, lambda product, share: product * share) AS survival
FROM (SELECT *, list(1 - died / at_risk) OVER (PARTITION BY cohort ORDER BY age_years) AS shares FROM years)
