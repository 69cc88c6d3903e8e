-- The cases in each income quartile beyond those expected at the richest quartile's rate.
-- uses: valued_facts
WITH quartiles AS (
    SELECT
        measure_id,
        income_quartile,
        count(*) AS county_count,
        sum(population_18_plus)::BIGINT AS adults,
        sum(hundredths * population_18_plus) / adults AS rate
    FROM valued_facts
    WHERE population_18_plus > 0 AND median_household_income IS NOT NULL
    GROUP BY measure_id, income_quartile
)
SELECT
    own.* EXCLUDE (rate),
    (round(own.rate) / 100)::DECIMAL(6, 2) AS weighted_pct,
    round(round((own.rate - richest.rate) * own.adults / 10000, 6))::BIGINT AS excess_cases
FROM quartiles AS own
LEFT JOIN quartiles AS richest
    ON richest.measure_id = own.measure_id AND richest.income_quartile = 4
