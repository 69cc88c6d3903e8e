-- The running population of the 100 counties with the most diabetes.
-- uses: matched_facts
SELECT
    county_fips, county_name, state_abbr, prevalence_pct, total_population,
    (sum(total_population) OVER worst_first)::BIGINT AS cumulative_population,
    TRY_CAST(
        round(10000 * cumulative_population / nullif(sum(total_population) OVER (), 0)) / 100
        AS DECIMAL(9, 2)
    ) AS cumulative_pop_pct_of_us
FROM matched_facts
WHERE measure_id = 'DIABETES'
WINDOW worst_first AS (ORDER BY hundredths DESC NULLS FIRST, county_fips)
QUALIFY row_number() OVER worst_first <= 100
