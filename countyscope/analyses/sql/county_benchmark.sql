-- Every measure of every county beside its state and national mean.
-- uses: matched_facts
WITH compared AS (
    SELECT
        *,
        if(state_abbr IS NULL, NULL, avg(hundredths) OVER (PARTITION BY measure_id, state_abbr))
            AS state_mean,
        avg(hundredths) OVER (PARTITION BY measure_id) AS national_mean
    FROM matched_facts
    WHERE measure_id IS NOT NULL
)
SELECT
    county_fips, county_name, state_abbr, measure_id, prevalence_pct,
    (round(state_mean) / 100)::DECIMAL(6, 2) AS state_avg_pct,
    (round(national_mean) / 100)::DECIMAL(6, 2) AS national_avg_pct,
    (round(hundredths - state_mean) / 100)::DECIMAL(7, 2) AS gap_to_state,
    (round(hundredths - national_mean) / 100)::DECIMAL(7, 2) AS gap_to_nation
FROM compared
