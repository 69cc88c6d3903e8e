-- Every measure's least-squares line against the uninsured rate.
-- uses: valued_facts
WITH points AS (
    SELECT measure_id, pct_uninsured::DOUBLE AS x, prevalence_pct::DOUBLE AS y
    FROM valued_facts
    WHERE x IS NOT NULL
)
SELECT
    measure_id,
    count(*) AS point_count,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ^ 2, NULL) AS r_squared
FROM points
GROUP BY measure_id
HAVING point_count >= 10
