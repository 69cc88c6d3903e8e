-- The poorest counties in the worst national quarter for diabetes.
-- uses: matched_facts
SELECT
    county_fips, county_name, state_abbr, prevalence_pct, national_pct_rank,
    median_household_income, pct_uninsured, pct_below_poverty, income_quartile, uninsured_quartile,
    total_population, population_size_category
FROM matched_facts
WHERE measure_id = 'DIABETES' AND income_quartile = 1 AND national_pct_rank >= 75
