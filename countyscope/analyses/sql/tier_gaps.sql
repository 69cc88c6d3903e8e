-- Every measure's gap between the lowest and the highest tier of four tierings.
-- uses: valued_facts
WITH tiered AS (
    SELECT
        measure_id,
        hundredths,
        unnest(['income', 'uninsured', 'poverty', 'size']) AS tiering,
        unnest([
            income_quartile,
            uninsured_quartile,
            poverty_quartile,
            CASE population_size_category WHEN 'Rural (<25k)' THEN 1 WHEN 'Metro (1M+)' THEN 4 END
        ]) AS tier
    FROM valued_facts
), ends AS (
    SELECT
        measure_id,
        tiering,
        count(*) FILTER (tier = 1) AS low_count,
        count(*) FILTER (tier = 4) AS high_count,
        avg(hundredths) FILTER (tier = 1) AS low,
        avg(hundredths) FILTER (tier = 4) AS high
    FROM tiered
    GROUP BY ALL
)
SELECT
    * EXCLUDE (low, high),
    (round(low) / 100)::DECIMAL(6, 2) AS low_avg_pct,
    (round(high) / 100)::DECIMAL(6, 2) AS high_avg_pct,
    (round(round(low - high, 8)) / 100)::DECIMAL(7, 2) AS gap_points,
    (round(round(10000 * (low - high) / nullif(high, 0), 8)) / 100)::DECIMAL(18, 2)
        AS relative_gap_pct
FROM ends
WHERE low_count > 0 AND high_count > 0
