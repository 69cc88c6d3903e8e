-- The five highest counties of every state and measure, with the state's rank.
-- uses: valued_facts
WITH states AS (
    SELECT
        measure_id,
        state_abbr,
        (round(avg(hundredths)) / 100)::DECIMAL(6, 2) AS state_avg_pct,
        rank() OVER (PARTITION BY measure_id ORDER BY avg(hundredths) DESC) AS state_burden_rank
    FROM valued_facts
    WHERE state_abbr <> 'US'
    GROUP BY measure_id, state_abbr
)
SELECT
    measure_id,
    state_abbr,
    row_number() OVER (PARTITION BY measure_id, state_abbr ORDER BY hundredths DESC, county_fips)
        AS county_rank_in_state,
    county_fips, county_name, prevalence_pct, state_avg_pct, state_burden_rank
FROM valued_facts
JOIN states USING (measure_id, state_abbr)
QUALIFY county_rank_in_state <= 5
