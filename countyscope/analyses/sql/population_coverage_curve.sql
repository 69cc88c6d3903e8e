-- Per measure, the counties and people covered from the highest county down.
-- uses: valued_facts
SELECT
    measure_id, county_fips, prevalence_pct,
    row_number() OVER worst_first AS curve_position,
    (sum(coalesce(total_population, 0)) OVER worst_first)::BIGINT AS cumulative_population,
    (round(10000 * curve_position / count(*) OVER whole) / 100)::DECIMAL(5, 2) AS county_share_pct,
    TRY_CAST(
        round(10000 * cumulative_population / nullif(sum(total_population) OVER whole, 0)) / 100
        AS DECIMAL(9, 2)
    ) AS population_share_pct
FROM valued_facts
WINDOW
    whole AS (PARTITION BY measure_id),
    worst_first AS (PARTITION BY measure_id ORDER BY hundredths DESC, county_fips)
