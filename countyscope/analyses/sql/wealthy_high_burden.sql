-- The richest counties in the worst national quarter for diabetes.
-- uses: matched_facts
SELECT
    county_fips, county_name, state_abbr, prevalence_pct, national_pct_rank,
    median_household_income, income_quartile, pct_uninsured, pct_65_plus, population_size_category
FROM matched_facts
WHERE measure_id = 'DIABETES' AND income_quartile = 4 AND national_pct_rank >= 75
