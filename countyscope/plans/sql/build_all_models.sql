-- The size of each published model.
-- uses: join_health_demographics, build_health_fact
SELECT
    'stage_estimates' AS model, 'staging' AS layer, 'view' AS kind, 18 AS column_count,
    count(*) AS row_count, count(DISTINCT county_fips) AS county_count
FROM stage_estimates
UNION ALL
SELECT 'stage_demographics', 'staging', 'view', 21, count(*), count(DISTINCT county_fips)
FROM stage_demographics
UNION ALL
SELECT 'join_health_demographics', 'intermediate', 'view', 29, count(*), count(DISTINCT county_fips)
FROM join_health_demographics
UNION ALL
SELECT 'build_county_dimension', 'marts', 'table', 25, count(*), count(DISTINCT county_fips)
FROM build_county_dimension
UNION ALL
SELECT 'build_health_fact', 'marts', 'table', 31, count(*), count(DISTINCT county_fips)
FROM build_health_fact
