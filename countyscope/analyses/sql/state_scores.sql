-- Every state row's distance from its state's mean, in sample deviations.
-- uses: matched_facts
SELECT
    *,
    avg(hundredths) OVER state AS state_mean,
    stddev_samp(hundredths) OVER state AS state_deviation,
    round((hundredths - state_mean) / state_deviation, 11) AS score
FROM matched_facts
WHERE state_abbr <> 'US' AND hundredths IS NOT NULL
WINDOW state AS (PARTITION BY measure_id, state_abbr)
QUALIFY min(hundredths) OVER state < max(hundredths) OVER state
