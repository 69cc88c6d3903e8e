-- One row that sums up the raw estimates.
SELECT
    count(*) AS row_count,
    count(DISTINCT locationid) AS county_count,
    count(DISTINCT measureid) AS measure_count,
    coalesce(string_agg(DISTINCT measureid, ',' ORDER BY measureid), '') AS measure_ids,
    coalesce(array_to_string(list_sort(list(DISTINCT year)), ','), '') AS years,
    count(*) - count(nullif(data_value, 'NaN'::DOUBLE)) AS null_values
FROM places_county
