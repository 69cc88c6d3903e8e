-- Each county's name and population in the two sources.
-- uses: stage_estimates, stage_demographics
WITH estimates AS (
    SELECT
        county_fips,
        max(county_name) AS estimates_name,
        max(total_population) AS estimates_population
    FROM stage_estimates
    GROUP BY ALL
), census AS (
    SELECT
        county_fips, county_name AS census_name, total_population AS census_population,
        if(county_name IS NULL, 0, count(*) OVER (PARTITION BY county_name) - 1) AS namesakes
    FROM stage_demographics
)
SELECT
    county_fips, estimates_name, census_name,
    census_name = estimates_name OR starts_with(census_name, estimates_name || ' ') AS names_agree,
    namesakes, estimates_population, census_population,
    (round(10000 * (estimates_population::BIGINT - census_population)
        / nullif(census_population, 0))
        / 100)::DECIMAL(18, 2) AS population_gap_pct
FROM estimates
JOIN census USING (county_fips)
