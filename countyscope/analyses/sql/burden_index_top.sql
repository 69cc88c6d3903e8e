-- The 50 counties with the highest burden index.
-- uses: burden_ranking_full
SELECT
    county_fips,
    max(county_name) AS county_name,
    max(state_abbr) AS state_abbr,
    burden_index,
    national_burden_rank,
    max(total_population) AS total_population,
    max(median_household_income) AS median_household_income,
    max(income_quartile) AS income_quartile,
    max(prevalence_pct) FILTER (measure_id = 'DIABETES') AS diabetes_pct,
    max(prevalence_pct) FILTER (measure_id = 'OBESITY') AS obesity_pct,
    max(prevalence_pct) FILTER (measure_id = 'BPHIGH') AS hypertension_pct
FROM burden_ranking_full
JOIN matched_facts USING (county_fips)
GROUP BY ALL
ORDER BY national_burden_rank, county_fips
LIMIT 50
