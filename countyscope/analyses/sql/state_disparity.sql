-- The gap between each state's worst and best county for diabetes.
-- uses: matched_facts
SELECT
    state_abbr, measure_id, measure_short,
    count(*) AS county_count,
    min(prevalence_pct) AS best_county_pct,
    max(prevalence_pct) AS worst_county_pct,
    worst_county_pct - best_county_pct AS disparity_gap,
    (round(avg(hundredths)) / 100)::DECIMAL(6, 2) AS state_avg_pct,
    (round(round(stddev_samp(hundredths), 7)) / 100)::DECIMAL(7, 2) AS stddev_pct,
    first(county_name ORDER BY hundredths DESC, county_name DESC NULLS LAST)
        FILTER (hundredths IS NOT NULL) AS worst_county_name
FROM matched_facts
WHERE measure_id = 'DIABETES' AND state_abbr <> 'US'
GROUP BY 1, 2, 3
HAVING county_count >= 5
