-- Every county, measure and year with more than one raw row.
SELECT
    locationid, measureid, year,
    count(*) - 1 AS surplus_rows,
    count(DISTINCT row_id) AS version_count,
    min(nullif(data_value, 'NaN'::DOUBLE)) AS min_value,
    max(nullif(data_value, 'NaN'::DOUBLE)) AS max_value,
    count(DISTINCT coalesce(data_value, 'NaN'::DOUBLE)) > 1 AS conflicting
FROM places_county
GROUP BY ALL
HAVING count(*) > 1
