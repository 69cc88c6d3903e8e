-- Diabetes ranks before and after removing the trend with the share of older residents.
-- uses: valued_facts
WITH adjusted AS (
    SELECT
        county_fips, state_abbr, prevalence_pct, pct_65_plus,
        (round(round(
            hundredths - (pct_65_plus - avg(pct_65_plus) OVER ()) * if(
                min(pct_65_plus) OVER () < max(pct_65_plus) OVER (),
                regr_slope(hundredths, pct_65_plus) OVER (),
                0
            ),
            8
        )) / 100)::DECIMAL(12, 2) AS adjusted_pct
    FROM valued_facts
    WHERE measure_id = 'DIABETES' AND pct_65_plus IS NOT NULL
)
SELECT
    *,
    rank() OVER (ORDER BY prevalence_pct DESC) AS crude_rank,
    rank() OVER (ORDER BY adjusted_pct DESC) AS adjusted_rank
FROM adjusted
