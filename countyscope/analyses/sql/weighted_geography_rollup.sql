-- State and national prevalence weighted by adult population.
-- uses: stage_estimates
WITH counties AS (
    SELECT *, (100 * prevalence_pct)::BIGINT AS hundredths
    FROM stage_estimates
    WHERE measure_id IS NOT NULL AND prevalence_pct IS NOT NULL AND population_18_plus > 0
        AND state_abbr <> 'US'
)
SELECT
    if(grouping(state_abbr) = 1, 'nation', 'state') AS geo_level,
    measure_id,
    state_abbr,
    count(*) AS county_count,
    sum(population_18_plus)::BIGINT AS adults,
    round(sum(hundredths * population_18_plus) / 10000)::BIGINT AS estimated_cases,
    (round(sum(hundredths * population_18_plus) / adults) / 100)::DECIMAL(6, 2) AS weighted_pct,
    (round(avg(hundredths)) / 100)::DECIMAL(6, 2) AS unweighted_pct
FROM counties
GROUP BY measure_id, ROLLUP (state_abbr)
