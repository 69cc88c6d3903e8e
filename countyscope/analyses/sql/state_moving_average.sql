-- The counties of Texas by diabetes, smoothed over three neighbouring places.
-- uses: matched_facts
SELECT
    state_abbr, county_name, row_number() OVER worst_first AS county_rank_in_state, prevalence_pct,
    (round(avg(hundredths) OVER (worst_first ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING))
        / 100)::DECIMAL(6, 2) AS moving_avg_3_county
FROM matched_facts
WHERE measure_id = 'DIABETES' AND state_abbr = 'TX'
WINDOW worst_first AS (ORDER BY hundredths DESC NULLS FIRST, county_fips)
