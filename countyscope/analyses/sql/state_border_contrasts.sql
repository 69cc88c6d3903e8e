-- The counties that face each other across each state border, compared per measure.
-- uses: neighbour_values
SELECT
    measure_id, left(county_fips, 2) AS state_code, left(neighbour_fips, 2) AS other_state_code,
    count(*) AS border_count,
    count(*) FILTER (own > other) AS higher_count,
    count(*) FILTER (own < other) AS lower_count,
    avg(own) / 100 AS state_avg_pct,
    avg(other) / 100 AS other_avg_pct,
    avg(own - other) / 100 AS gap_pct
FROM neighbour_values
WHERE state_code < other_state_code
GROUP BY ALL
