-- The state comparison table once the whole stream has been taken in.
-- uses: matched_facts
SELECT
    measure_id,
    state_abbr,
    count(*) AS county_count,
    count(hundredths) AS value_count,
    (round(avg(hundredths)) / 100)::DECIMAL(6, 2) AS avg_prevalence_pct,
    max(prevalence_pct) AS max_prevalence_pct
FROM matched_facts
WHERE measure_id IS NOT NULL AND state_abbr <> 'US'
GROUP BY ALL
