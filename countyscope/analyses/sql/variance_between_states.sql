-- The share of each measure's variation that lies between states.
-- uses: valued_facts
WITH counties AS (
    SELECT *, avg(hundredths) OVER (PARTITION BY measure_id, state_abbr) AS state_mean
    FROM valued_facts
    WHERE state_abbr <> 'US'
)
SELECT
    measure_id,
    count(DISTINCT state_abbr) AS state_count,
    count(*) AS county_count,
    if(min(hundredths) < max(hundredths), var_pop(state_mean) / var_pop(hundredths), NULL)
        AS between_share
FROM counties
GROUP BY measure_id
