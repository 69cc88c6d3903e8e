-- Diabetes in every county of Mississippi.
-- uses: build_health_fact
SELECT
    county_fips, county_name, prevalence_pct, state_pct_rank, national_pct_rank,
    median_household_income, pct_uninsured, income_quartile
FROM build_health_fact
WHERE measure_id = 'DIABETES' AND state_abbr = 'MS'
