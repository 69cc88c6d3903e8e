-- Each state's change from the year before, over the counties that have both years.
-- uses: year_over_year_change
SELECT
    county_fips[1:2] AS state_fips,
    measure_id,
    data_year,
    count(*) AS paired_counties,
    (round(avg((100 * change_points)::BIGINT)) / 100)::DECIMAL(7, 2) AS avg_change_points,
    count(*) FILTER (intervals_apart AND change_points > 0) AS clearly_up,
    count(*) FILTER (intervals_apart AND change_points < 0) AS clearly_down
FROM year_over_year_change
WHERE change_points IS NOT NULL
GROUP BY ALL
