-- The grade of each publication day once the whole stream has been taken in.
WITH distinct_rows AS (
    SELECT
        row_id, updated_at, locationid, nullif(data_value, 'NaN'::DOUBLE) AS value,
        count(*) AS deliveries
    FROM places_county
    GROUP BY ALL
)
SELECT
    updated_at::DATE AS published_on,
    count(*) AS row_count,
    sum(deliveries - 1)::BIGINT AS repeats,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (value NOT BETWEEN 0 AND 100) AS out_of_range,
    count(*) FILTER (locationid NOT SIMILAR TO '[0-9]{11}') AS bad_keys,
    CASE
        WHEN out_of_range + bad_keys > 0 THEN 'FAIL'
        WHEN 20 * null_values >= row_count THEN 'WARN'
        ELSE 'PASS'
    END AS status
FROM distinct_rows
GROUP BY published_on
