-- Each core condition's mean and spread in each income quartile.
-- uses: matched_facts
SELECT
    income_quartile, measure_id, measure_short,
    count(*) AS county_count,
    (round(avg(hundredths)) / 100)::DECIMAL(6, 2) AS avg_prevalence_pct,
    (round(round(stddev_samp(hundredths), 7)) / 100)::DECIMAL(7, 2) AS stddev_prevalence
FROM matched_facts
WHERE is_core
GROUP BY ALL
