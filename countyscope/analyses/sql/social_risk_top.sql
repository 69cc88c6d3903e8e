-- The 50 counties with the highest mean of food, housing and transport insecurity.
-- uses: matched_facts
SELECT
    county_fips,
    max(county_name) AS county_name,
    max(state_abbr) AS state_abbr,
    max(total_population) AS total_population,
    max(income_quartile) AS income_quartile,
    max(median_household_income) AS median_household_income,
    max(prevalence_pct) FILTER (measure_id = 'FOODINSECU') AS food_insecurity_pct,
    max(prevalence_pct) FILTER (measure_id = 'HOUSINSECU') AS housing_insecurity_pct,
    max(prevalence_pct) FILTER (measure_id = 'LACKTRPT') AS lack_transport_pct,
    max(prevalence_pct) FILTER (measure_id = 'LONELINESS') AS loneliness_pct,
    max(prevalence_pct) FILTER (measure_id = 'DIABETES') AS diabetes_pct,
    max(prevalence_pct) FILTER (measure_id = 'DEPRESSION') AS depression_pct,
    (round(sum(hundredths) FILTER (measure_id IN ('FOODINSECU', 'HOUSINSECU', 'LACKTRPT')) / 3)
        / 100)::DECIMAL(6, 2) AS avg_sdoh_burden
FROM matched_facts
GROUP BY county_fips
HAVING count(hundredths) FILTER (measure_id IN ('FOODINSECU', 'HOUSINSECU')) = 2
ORDER BY avg_sdoh_burden DESC, county_fips
LIMIT 50
