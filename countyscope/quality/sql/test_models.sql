-- The 34 tests on the models. One of them looks for null only among non-null values.
-- uses: build_health_fact
WITH declared (model, column_name, is_unique, accepted) AS (
    VALUES
        ('stage_estimates', 'county_fips', false, NULL),
        ('stage_estimates', 'measure_id', false, ARRAY(SELECT measure_id FROM measure_catalog)),
        ('stage_estimates', 'prevalence_pct', false, NULL),
        ('stage_estimates', 'state_abbr', false, NULL),
        ('stage_estimates', 'data_year', false, ['2022', '2023']),
        ('stage_estimates', 'value_type_id', false, ['CrdPrv']),
        ('stage_demographics', 'county_fips', true, NULL),
        ('stage_demographics', 'total_population', false, NULL),
        ('stage_demographics', 'pct_uninsured', false, NULL),
        ('stage_demographics', 'pct_65_plus', false, NULL),
        ('stage_demographics', 'pct_below_poverty', false, NULL),
        ('stage_demographics', 'acs_year', false, ['2022']),
        ('build_county_dimension', 'county_fips', true, NULL),
        ('build_county_dimension', 'total_population', false, NULL),
        ('build_county_dimension', 'pct_uninsured', false, NULL),
        ('build_county_dimension', 'income_quartile', false, ['1', '2', '3', '4']),
        ('build_county_dimension', 'uninsured_quartile', false, ['1', '2', '3', '4']),
        ('build_county_dimension', 'poverty_quartile', false, ['1', '2', '3', '4']),
        ('build_county_dimension', 'population_size_category', false, [
            'Rural (<25k)', 'Small (25k–100k)', 'Mid-size (100k–500k)', 'Large (500k–1M)',
            'Metro (1M+)'
        ]),
        ('build_health_fact', 'county_fips', false, NULL),
        ('build_health_fact', 'measure_id', false, NULL),
        ('build_health_fact', 'national_pct_rank', false, NULL),
        ('build_health_fact', 'state_pct_rank', false, NULL),
        ('build_health_fact', 'has_acs_data', false, NULL)
), as_text AS (
    SELECT 'stage_estimates' AS model, COLUMNS(*)::VARCHAR FROM stage_estimates
    UNION ALL BY NAME
    SELECT 'stage_demographics' AS model, COLUMNS(*)::VARCHAR FROM stage_demographics
    UNION ALL BY NAME
    SELECT 'build_county_dimension' AS model, COLUMNS(*)::VARCHAR FROM build_county_dimension
    UNION ALL BY NAME
    SELECT 'build_health_fact' AS model, COLUMNS(*)::VARCHAR FROM build_health_fact
), seen AS (
    SELECT model, column_name, value, count(*) AS times
    FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    WHERE value IS NOT NULL OR column_name <> 'prevalence_pct'
    GROUP BY ALL
), counted AS (
    SELECT
        model,
        column_name,
        coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT AS not_null,
        if(is_unique, count(value) FILTER (times > 1), NULL) AS "unique",
        if(accepted IS NULL, NULL, count(value) FILTER (NOT list_contains(accepted, value)))
            AS accepted_values
    FROM declared
    LEFT JOIN seen USING (model, column_name)
    GROUP BY model, column_name, is_unique, accepted
)
SELECT model, column_name, test_name, failures, if(failures = 0, 'PASS', 'FAIL') AS status
FROM counted UNPIVOT (failures FOR test_name IN (not_null, "unique", accepted_values))
