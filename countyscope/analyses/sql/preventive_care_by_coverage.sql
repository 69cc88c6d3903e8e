-- The use of five preventive services in each quartile of the uninsured rate.
-- uses: matched_facts
SELECT
    uninsured_quartile,
    (round(avg(hundredths) FILTER (measure_id = 'CHECKUP')) / 100)::DECIMAL(6, 2)
        AS avg_annual_checkup_pct,
    (round(avg(hundredths) FILTER (measure_id = 'DENTAL')) / 100)::DECIMAL(6, 2)
        AS avg_dental_visit_pct,
    (round(avg(hundredths) FILTER (measure_id = 'MAMMOUSE')) / 100)::DECIMAL(6, 2)
        AS avg_mammography_pct,
    (round(avg(hundredths) FILTER (measure_id = 'COLON_SCREEN')) / 100)::DECIMAL(6, 2)
        AS avg_colorectal_screen_pct,
    (round(avg(hundredths) FILTER (measure_id = 'CHOLSCREEN')) / 100)::DECIMAL(6, 2)
        AS avg_cholesterol_screen_pct,
    count(DISTINCT county_fips) AS county_count
FROM matched_facts
WHERE measure_id IN ('CHECKUP', 'DENTAL', 'MAMMOUSE', 'COLON_SCREEN', 'CHOLSCREEN')
GROUP BY ALL
