-- The counties at least 1.5 deviations above their state's mean for diabetes.
-- uses: state_scores
SELECT
    county_fips, county_name, state_abbr, prevalence_pct,
    (round(state_mean) / 100)::DECIMAL(6, 2) AS state_avg_pct,
    (round(round(state_deviation, 7)) / 100)::DECIMAL(7, 2) AS state_stddev,
    (round(round(100 * score, 7)) / 100)::DECIMAL(7, 2) AS z_score,
    median_household_income, pct_uninsured, total_population
FROM state_scores
WHERE measure_id = 'DIABETES' AND score >= 1.5
