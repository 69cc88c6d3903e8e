-- The 25 counties with the most diabetes; withheld values lead.
-- uses: matched_facts
SELECT
    county_fips, county_name, state_abbr, prevalence_pct, national_pct_rank, ci_low, ci_high,
    total_population, median_household_income, income_quartile
FROM matched_facts
WHERE measure_id = 'DIABETES'
QUALIFY row_number() OVER (ORDER BY hundredths DESC NULLS FIRST, county_fips) <= 25
