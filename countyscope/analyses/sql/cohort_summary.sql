-- The poorest, least insured counties against all counties, per state and for the nation.
-- uses: matched_facts
WITH counties AS (
    SELECT *, income_quartile = 1 AND uninsured_quartile = 4 AS in_cohort
    FROM matched_facts
    WHERE measure_id = 'DIABETES'
)
SELECT
    if(grouping(state_abbr) = 1, 'nation', 'state') AS geo_level,
    state_abbr,
    count(*) AS county_count,
    count(*) FILTER (in_cohort) AS cohort_count,
    (round(avg(hundredths)) / 100)::DECIMAL(6, 2) AS all_avg_pct,
    (round(avg(hundredths) FILTER (in_cohort)) / 100)::DECIMAL(6, 2) AS cohort_avg_pct,
    (round(avg((100 * pct_uninsured)::BIGINT) FILTER (in_cohort)) / 100)::DECIMAL(5, 2)
        AS cohort_avg_uninsured,
    round(avg(median_household_income) FILTER (in_cohort))::BIGINT AS cohort_avg_income
FROM counties
GROUP BY ROLLUP (state_abbr)
