-- The states ranked by their counties' mean diabetes prevalence.
-- uses: matched_facts
SELECT
    state_abbr,
    count(*) AS county_count,
    (round(avg(hundredths)) / 100)::DECIMAL(6, 2) AS avg_prevalence_pct,
    (round(median(hundredths)) / 100)::DECIMAL(6, 2) AS median_prevalence_pct,
    min(prevalence_pct) AS min_prevalence_pct,
    max(prevalence_pct) AS max_prevalence_pct,
    max_prevalence_pct - min_prevalence_pct AS within_state_range,
    rank() OVER (ORDER BY avg(hundredths) DESC NULLS FIRST) AS state_burden_rank
FROM matched_facts
WHERE measure_id = 'DIABETES' AND state_abbr <> 'US'
GROUP BY state_abbr
