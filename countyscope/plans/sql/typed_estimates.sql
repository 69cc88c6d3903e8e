-- Every raw county row in its staged form, before one version per key is chosen.
SELECT
    lpad(locationid, 11, '0') AS county_fips,
    locationname AS county_name,
    stateabbr AS state_abbr,
    statedesc AS state_name,
    year AS data_year,
    category AS measure_category,
    categoryid AS category_id,
    measure AS measure_name,
    measureid AS measure_id,
    short_question_text AS measure_short,
    datasource AS data_source,
    TRY_CAST(data_value::VARCHAR AS DECIMAL(6, 2)) AS prevalence_pct,
    TRY_CAST(low_confidence_limit::VARCHAR AS DECIMAL(6, 2)) AS ci_low,
    TRY_CAST(high_confidence_limit::VARCHAR AS DECIMAL(6, 2)) AS ci_high,
    data_value_unit AS value_unit,
    datavaluetypeid AS value_type_id,
    TRY_CAST(round_even(totalpopulation, 0) AS INTEGER) AS total_population,
    TRY_CAST(round_even(totalpop18plus, 0) AS INTEGER) AS population_18_plus,
    updated_at,
    row_id
FROM places_county
WHERE locationid <> '00000000059'
