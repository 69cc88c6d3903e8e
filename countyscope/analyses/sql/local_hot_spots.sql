-- Every estimate, labelled by how it and its neighbours stand to the mean of all counties.
-- uses: stage_estimates, neighbour_values
WITH published AS (
    SELECT county_fips, measure_id, prevalence_pct, (100 * prevalence_pct)::BIGINT AS own
    FROM stage_estimates
    WHERE measure_id IS NOT NULL AND prevalence_pct IS NOT NULL
), nation AS (
    SELECT measure_id, sum(own) / count(*) AS mean, stddev_pop(own) AS spread
    FROM published
    GROUP BY measure_id
), around AS (
    SELECT county_fips, measure_id, count(*) AS neighbours, sum(other) / count(*) AS their_mean
    FROM neighbour_values
    GROUP BY county_fips, measure_id
)
SELECT
    county_fips, measure_id, prevalence_pct,
    coalesce(neighbours, 0) AS neighbour_count,
    (their_mean - mean) * sqrt(neighbours) / nullif(spread, 0) AS neighbour_z,
    CASE
        WHEN own > mean AND neighbour_z >= 1.96 THEN 'hot spot'
        WHEN own < mean AND neighbour_z <= -1.96 THEN 'cold spot'
        WHEN own > mean AND neighbour_z <= -1.96 THEN 'high outlier'
        WHEN own < mean AND neighbour_z >= 1.96 THEN 'low outlier'
        ELSE 'unremarkable'
    END AS pattern
FROM published
JOIN nation USING (measure_id)
LEFT JOIN around USING (county_fips, measure_id)
