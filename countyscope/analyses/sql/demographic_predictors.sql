-- Each measure's correlation with each census figure, strongest first.
-- uses: valued_facts
WITH points AS (
    SELECT measure_id, hundredths, COLUMNS('^(median|pct)_')::DOUBLE FROM valued_facts
)
SELECT
    measure_id,
    predictor,
    count(*) AS county_count,
    corr(figure, hundredths) AS correlation,
    row_number() OVER (
        PARTITION BY measure_id ORDER BY round(abs(correlation), 6) DESC, predictor
    )::INT AS strength_rank
FROM points UNPIVOT (figure FOR predictor IN (COLUMNS('^(median|pct)_')))
GROUP BY measure_id, predictor
HAVING county_count >= 10 AND min(figure) < max(figure) AND min(hundredths) < max(hundredths)
