-- The 33 checks on the raw tables, both of which exist with all of their columns.
-- uses: key_coverage, duplicate_estimate_keys, profile_estimates
WITH keys AS (
    SELECT 'places_county' AS table_name, locationid AS key FROM places_county
    UNION ALL SELECT 'acs_county', fips FROM acs_county
    UNION ALL SELECT unnest(['places_county', 'acs_county']), NULL
), census_ranges AS (
    SELECT count(if(nullif(COLUMNS('^pct_'), 'NaN'::DOUBLE) NOT BETWEEN 0 AND 100, 1, NULL))
    FROM acs_county
), checks (table_name, check_name, violations, if_violated) AS (
    SELECT 'places_county', 'column:' || unnest([
        'year', 'stateabbr', 'locationid', 'category', 'measureid', 'datavaluetypeid', 'data_value'
    ]), 0, 'FAIL'
    UNION ALL
    SELECT 'acs_county', 'column:' || unnest([
        'fips', 'name', 'total_population', 'median_household_income', 'pct_uninsured',
        'pct_65_plus', 'pct_below_poverty'
    ]), 0, 'FAIL'
    UNION ALL
    SELECT DISTINCT table_name, 'exists', 0, 'FAIL' FROM keys
    UNION ALL
    SELECT table_name, 'key_length', count(*) FILTER (length(key) <> 11), 'FAIL'
    FROM keys GROUP BY ALL
    UNION ALL
    SELECT table_name, 'key_digits', count(*) FILTER (key NOT SIMILAR TO '[0-9]{11}'), 'FAIL'
    FROM keys GROUP BY ALL
    UNION ALL
    SELECT 'places_county', 'duplicates', coalesce(sum(surplus_rows), 0), 'FAIL'
    FROM duplicate_estimate_keys
    UNION ALL
    SELECT 'places_county', 'state_prefix', count(DISTINCT county_key[1:2]), 'WARN'
    FROM key_coverage WHERE estimate_rows > 0 AND NOT valid_state
    UNION ALL
    SELECT
        'places_county', 'null_rate', null_values, if(20 * null_values < row_count, 'PASS', 'WARN')
    FROM profile_estimates
    UNION ALL
    SELECT 'places_county', 'range:data_value', count(*), 'FAIL'
    FROM places_county WHERE nullif(data_value, 'NaN'::DOUBLE) NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT
        'places_county', 'coverage', count(*) FILTER (found_in <> 'both') AS missed,
        if(50 * missed <= count(*), 'PASS', 'WARN')
    FROM key_coverage WHERE estimate_rows > 0
    UNION ALL
    SELECT 'acs_county', 'range:' || figure, outside, 'WARN'
    FROM census_ranges UNPIVOT (outside FOR figure IN (COLUMNS(*)))
    UNION ALL
    SELECT 'acs_county', 'income_positive', count(*), 'FAIL'
    FROM acs_county WHERE median_household_income <= 0
)
SELECT
    table_name, check_name, violations::BIGINT AS violations,
    if(violations = 0, 'PASS', if_violated) AS status
FROM checks
