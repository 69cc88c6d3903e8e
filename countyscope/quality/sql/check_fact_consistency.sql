-- The checks that span several columns or rows of the fact table.
-- uses: build_health_fact
WITH counties AS (
    SELECT count(DISTINCT county_name) AS names, count(DISTINCT state_abbr) AS states
    FROM build_health_fact
    GROUP BY county_fips
), tallies AS (
    SELECT
        count(*) - count(DISTINCT (county_fips, measure_id)) AS one_row_per_key,
        count(*) FILTER (has_acs_data <> (population_size_category IS NOT NULL))
            AS census_flag_matches_tier,
        count(*) FILTER (ci_low > ci_high) AS interval_in_order,
        count(*) FILTER (ci_low <= ci_high AND prevalence_pct NOT BETWEEN ci_low AND ci_high)
            AS value_within_interval,
        count(*) FILTER (population_18_plus > total_population) AS adults_within_population,
        (SELECT count(*) FROM counties WHERE names > 1) AS one_name_per_county,
        (SELECT count(*) FROM counties WHERE states > 1) AS one_state_per_county
    FROM build_health_fact
)
SELECT
    check_name,
    violations,
    CASE
        WHEN violations = 0 THEN 'PASS'
        WHEN check_name IN ('one_row_per_key', 'census_flag_matches_tier') THEN 'FAIL'
        ELSE 'WARN'
    END AS status
FROM tallies UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
