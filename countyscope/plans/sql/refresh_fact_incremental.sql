-- The whole fact compared with the fact as it stood on 15 November 2025.
-- uses: typed_estimates, build_health_fact
WITH early AS (
    SELECT DISTINCT ON (county_fips, measure_id) *
    FROM typed_estimates
    WHERE updated_at < TIMESTAMP '2025-11-15'
    ORDER BY data_year DESC NULLS FIRST, updated_at DESC, row_id DESC
), earlier AS (
    SELECT
        county_fips, measure_id, data_year, prevalence_pct,
        round(
            1000 * (rank() OVER (nation ORDER BY prevalence_pct NULLS LAST) - 1)
            / greatest(count(*) OVER nation - 1, 1)
        ) AS national_tenths,
        round(
            1000 * (rank() OVER (state ORDER BY prevalence_pct NULLS LAST) - 1)
            / greatest(count(*) OVER state - 1, 1)
        ) AS state_tenths
    FROM early
    WINDOW nation AS (PARTITION BY measure_id), state AS (PARTITION BY measure_id, state_abbr)
)
SELECT
    f.county_fips, f.measure_id, f.data_year, f.prevalence_pct, national_pct_rank, state_pct_rank,
    CASE
        WHEN e.county_fips IS NULL THEN 'inserted'
        WHEN e.data_year IS DISTINCT FROM f.data_year THEN 'revised'
        WHEN e.prevalence_pct IS DISTINCT FROM f.prevalence_pct THEN 'revised'
        WHEN national_tenths <> 10 * national_pct_rank THEN 'reranked'
        WHEN state_tenths <> 10 * state_pct_rank THEN 'reranked'
        ELSE 'same'
    END AS change_type
FROM build_health_fact AS f
LEFT JOIN earlier AS e
    ON e.county_fips = f.county_fips AND e.measure_id IS NOT DISTINCT FROM f.measure_id
