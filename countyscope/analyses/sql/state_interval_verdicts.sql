-- How the confidence intervals of a state's counties lie relative to the state's mean.
-- uses: valued_facts
WITH counties AS (
    SELECT *, avg(hundredths) OVER (PARTITION BY measure_id, state_abbr) AS state_mean
    FROM valued_facts
    WHERE state_abbr <> 'US'
)
SELECT
    measure_id,
    state_abbr,
    (round(avg(hundredths)) / 100)::DECIMAL(6, 2) AS state_avg_pct,
    count(*) FILTER (ci_low <= ci_high AND 100 * ci_low > state_mean) AS clearly_above,
    count(*) FILTER (ci_low <= ci_high AND 100 * ci_high < state_mean) AS clearly_below,
    count(*) FILTER (state_mean BETWEEN 100 * ci_low AND 100 * ci_high) AS overlapping,
    count(*) FILTER ((ci_low <= ci_high) IS NOT TRUE) AS without_interval
FROM counties
GROUP BY measure_id, state_abbr
