-- Outcomes, behaviours, income and coverage in each size tier.
-- uses: matched_facts
SELECT
    population_size_category,
    count(DISTINCT county_fips) AS county_count,
    (round(avg(hundredths) FILTER (measure_id = 'DIABETES')) / 100)::DECIMAL(6, 2)
        AS avg_diabetes_pct,
    (round(avg(hundredths) FILTER (measure_id = 'OBESITY')) / 100)::DECIMAL(6, 2)
        AS avg_obesity_pct,
    (round(avg(hundredths) FILTER (measure_id = 'CSMOKING')) / 100)::DECIMAL(6, 2)
        AS avg_smoking_pct,
    (round(avg(hundredths) FILTER (measure_id = 'LPA')) / 100)::DECIMAL(6, 2)
        AS avg_no_exercise_pct,
    (round(avg(hundredths) FILTER (measure_id = 'DEPRESSION')) / 100)::DECIMAL(6, 2)
        AS avg_depression_pct,
    (round(avg(hundredths) FILTER (measure_id = 'CHECKUP')) / 100)::DECIMAL(6, 2)
        AS avg_annual_checkup_pct,
    round(avg(median_household_income))::BIGINT AS avg_median_income,
    (round(avg((100 * pct_uninsured)::BIGINT)) / 100)::DECIMAL(5, 2) AS avg_pct_uninsured
FROM matched_facts
WHERE measure_id IN ('DIABETES', 'OBESITY', 'CSMOKING', 'LPA', 'DEPRESSION', 'CHECKUP')
GROUP BY ALL
