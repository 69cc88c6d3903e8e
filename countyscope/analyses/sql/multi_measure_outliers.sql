-- The counties that stand out within their state on at least two core conditions.
-- uses: state_scores
SELECT
    county_fips,
    count(*)::INT AS measures_scored,
    count_if(score >= 1.5)::INT AS measures_high,
    string_agg(measure_id, ',' ORDER BY measure_id) FILTER (score >= 1.5) AS high_measures,
    (round(round(100 * max(score), 7)) / 100)::DECIMAL(7, 2) AS max_z_score
FROM state_scores
WHERE is_core
GROUP BY county_fips
HAVING measures_high >= 2
