-- The counties that are both among the poorest and the least insured.
-- uses: matched_facts
SELECT
    county_fips, county_name, state_abbr, prevalence_pct AS diabetes_prevalence_pct, pct_uninsured,
    pct_below_poverty, median_household_income, total_population, population_size_category,
    national_pct_rank
FROM matched_facts
WHERE measure_id = 'DIABETES' AND income_quartile = 1 AND uninsured_quartile = 4
