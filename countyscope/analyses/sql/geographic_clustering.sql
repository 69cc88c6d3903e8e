-- Moran's I of every measure, overall and around the state means.
-- uses: neighbour_values
WITH centred AS (
    SELECT
        county_fips, measure_id,
        own - avg(own) OVER (PARTITION BY measure_id) AS z,
        own - avg(own) OVER (PARTITION BY measure_id, left(county_fips, 2)) AS state_z
    FROM (SELECT DISTINCT county_fips, measure_id, own FROM neighbour_values)
), lagged AS (
    SELECT ours.*, count(*) AS neighbours, avg(theirs.z) AS lag, avg(theirs.state_z) AS state_lag
    FROM centred AS ours
    JOIN neighbour_values USING (county_fips, measure_id)
    JOIN centred AS theirs
        ON theirs.county_fips = neighbour_fips AND theirs.measure_id = ours.measure_id
    GROUP BY ALL
)
SELECT
    measure_id, count(*) AS county_count, (sum(neighbours) // 2)::BIGINT AS border_count,
    sum(z * lag) / nullif(sum(z * z), 0) AS morans_i,
    sum(state_z * state_lag) / nullif(sum(state_z * state_z), 0) AS within_state_i
FROM lagged
GROUP BY measure_id
