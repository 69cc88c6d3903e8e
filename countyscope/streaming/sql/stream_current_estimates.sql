-- The current estimates once the whole stream has been taken in.
-- uses: winning_estimates
SELECT county_fips, measure_id, row_id, state_abbr, data_year, prevalence_pct, ci_low, ci_high
FROM winning_estimates
