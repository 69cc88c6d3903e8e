-- Every two measures correlated over the counties that have both.
-- uses: valued_facts
WITH points AS (
    SELECT county_fips, measure_id, hundredths AS v, national_pct_rank AS r FROM valued_facts
)
SELECT
    a.measure_id AS measure_a,
    b.measure_id AS measure_b,
    count(*) AS county_count,
    if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS value_corr,
    if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS rank_corr
FROM points AS a
JOIN points AS b ON a.county_fips = b.county_fips AND a.measure_id < b.measure_id
GROUP BY 1, 2
HAVING county_count >= 10
