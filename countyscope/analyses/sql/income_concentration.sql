-- Each measure's concentration index and slope index along the income scale.
-- uses: valued_facts
WITH placed AS (
    SELECT
        measure_id,
        hundredths,
        population_18_plus AS adults,
        (
            sum(adults) OVER (PARTITION BY measure_id ORDER BY median_household_income)
            - sum(adults) OVER (PARTITION BY measure_id, median_household_income) / 2
        ) / sum(adults) OVER (PARTITION BY measure_id) AS place
    FROM valued_facts
    WHERE population_18_plus > 0 AND median_household_income IS NOT NULL
)
SELECT
    measure_id,
    count(*) AS county_count,
    (round(sum(hundredths * adults) / sum(adults)) / 100)::DECIMAL(6, 2) AS weighted_pct,
    2 * sum(hundredths * adults * place) / nullif(sum(hundredths * adults), 0) - 1
        AS concentration_index,
    sum(hundredths * adults * (place - 0.5)) / nullif(sum(adults * (place - 0.5) ^ 2), 0) / 100
        AS slope_index
FROM placed
GROUP BY measure_id
