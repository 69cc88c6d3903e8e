-- Crude and age-adjusted prevalence of the latest year that has both, and their ranks.
-- uses: crude_by_year
WITH adjusted AS (
    SELECT DISTINCT ON (county_fips, measure_id, data_year)
        lpad(locationid, 11, '0') AS county_fips, measureid AS measure_id, year AS data_year,
        TRY_CAST(data_value::VARCHAR AS DECIMAL(6, 2)) AS adjusted_pct
    FROM places_age_adjusted
    WHERE datavaluetypeid = 'AgeAdjPrv' AND locationid <> '00000000059'
    ORDER BY updated_at DESC, row_id DESC
), paired AS (
    SELECT DISTINCT ON (county_fips, measure_id)
        county_fips, measure_id, county_name, state_abbr, data_year,
        prevalence_pct AS crude_pct, adjusted_pct
    FROM crude_by_year JOIN adjusted USING (county_fips, measure_id, data_year)
    WHERE prevalence_pct IS NOT NULL AND adjusted_pct IS NOT NULL
    ORDER BY data_year DESC
), ranked AS (
    SELECT
        *, (adjusted_pct - crude_pct)::DECIMAL(7, 2) AS gap_points,
        (round(
            1000 * (rank() OVER (nation ORDER BY crude_pct) - 1)
            / greatest(count(*) OVER nation - 1, 1)
        ) / 10)::DECIMAL(4, 1) AS crude_pct_rank,
        (round(
            1000 * (rank() OVER (nation ORDER BY adjusted_pct) - 1)
            / greatest(count(*) OVER nation - 1, 1)
        ) / 10)::DECIMAL(4, 1) AS adjusted_pct_rank
    FROM paired
    WINDOW nation AS (PARTITION BY measure_id)
)
SELECT *, (adjusted_pct_rank - crude_pct_rank)::DECIMAL(5, 1) AS rank_shift FROM ranked
