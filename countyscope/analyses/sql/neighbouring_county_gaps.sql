-- Every estimate against those of the bordering counties, and its belt of high counties.
-- uses: build_health_fact, neighbour_values
WITH RECURSIVE high AS MATERIALIZED (
    SELECT county_fips, measure_id
    FROM build_health_fact
    WHERE national_pct_rank >= 75 AND prevalence_pct IS NOT NULL
), links AS MATERIALIZED (
    SELECT pair.*
    FROM neighbour_values AS pair
    JOIN high ON high.county_fips = pair.neighbour_fips AND high.measure_id = pair.measure_id
), reached (county_fips, measure_id, member) AS (
    SELECT county_fips, measure_id, county_fips FROM high
    UNION
    SELECT reached.county_fips, reached.measure_id, neighbour_fips
    FROM reached
    JOIN links ON links.county_fips = member AND links.measure_id = reached.measure_id
), belts AS (
    SELECT county_fips, measure_id, min(member) AS belt_id, count(*) AS belt_size
    FROM reached
    GROUP BY ALL
), compared AS (
    SELECT
        county_fips, measure_id, count(*) AS neighbours,
        (round(avg(other)) / 100)::DECIMAL(6, 2) AS neighbour_avg_pct,
        (round(avg(own - other)) / 100)::DECIMAL(7, 2) AS gap_to_neighbours,
        first(neighbour_fips ORDER BY abs(own - other) DESC, neighbour_fips) AS sharpest_fips,
        first(own - other ORDER BY abs(own - other) DESC, neighbour_fips) AS sharpest
    FROM neighbour_values
    GROUP BY ALL
)
SELECT
    county_fips, measure_id, state_abbr, prevalence_pct, coalesce(neighbours, 0) AS neighbour_count,
    neighbour_avg_pct, gap_to_neighbours, sharpest_fips,
    (sharpest / 100)::DECIMAL(7, 2) AS sharpest_gap, belt_id, belt_size
FROM build_health_fact
LEFT JOIN compared USING (county_fips, measure_id)
LEFT JOIN belts USING (county_fips, measure_id)
WHERE measure_id IS NOT NULL AND prevalence_pct IS NOT NULL
