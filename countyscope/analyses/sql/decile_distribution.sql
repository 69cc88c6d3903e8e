-- Ten equal-count buckets of counties by obesity.
-- uses: matched_facts
WITH placed AS (
    SELECT *, ntile(10) OVER (ORDER BY hundredths NULLS LAST)::INT AS decile
    FROM matched_facts
    WHERE measure_id = 'OBESITY'
)
SELECT
    decile,
    count(*) AS county_count,
    min(prevalence_pct) AS min_pct,
    max(prevalence_pct) AS max_pct,
    (round(avg(hundredths)) / 100)::DECIMAL(6, 2) AS avg_pct
FROM placed
GROUP BY ALL
