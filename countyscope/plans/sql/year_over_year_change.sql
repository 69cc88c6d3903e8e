-- Every year of every county and measure beside the year just before it.
-- uses: typed_estimates
WITH yearly AS (
    SELECT DISTINCT ON (county_fips, measure_id, data_year) *
    FROM typed_estimates
    WHERE measure_id IS NOT NULL AND data_year IS NOT NULL
    ORDER BY updated_at DESC, row_id DESC
)
SELECT
    now.county_fips, now.measure_id, now.data_year, now.prevalence_pct,
    earlier.prevalence_pct AS previous_pct,
    now.prevalence_pct - earlier.prevalence_pct AS change_points,
    CASE WHEN now.ci_low + now.ci_high + earlier.ci_low + earlier.ci_high IS NOT NULL
        THEN now.ci_low > earlier.ci_high OR earlier.ci_low > now.ci_high
    END AS intervals_apart
FROM yearly AS now
LEFT JOIN yearly AS earlier
    ON earlier.county_fips = now.county_fips
    AND earlier.measure_id = now.measure_id
    AND earlier.data_year = now.data_year::BIGINT - 1
