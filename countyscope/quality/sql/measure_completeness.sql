-- Per state and accepted measure, the counties that have and lack a current value.
-- uses: stage_estimates
WITH expected AS (
    SELECT
        county_fips[1:2] AS state_fips,
        unnest((SELECT list(measure_id) FROM measure_catalog)) AS measure_id,
        count(DISTINCT county_fips) AS county_count
    FROM stage_estimates
    GROUP BY state_fips
)
SELECT
    state_fips, measure_id, county_count,
    count(prevalence_pct) AS with_value,
    count(county_fips) - count(prevalence_pct) AS withheld,
    county_count - count(county_fips) AS absent,
    count(*) FILTER (data_year < survey_year) AS outdated
FROM expected
JOIN measure_catalog USING (measure_id)
LEFT JOIN (SELECT *, county_fips[1:2] AS state_fips FROM stage_estimates)
    USING (state_fips, measure_id)
GROUP BY state_fips, measure_id, county_count
