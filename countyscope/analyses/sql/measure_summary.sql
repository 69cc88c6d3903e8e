-- The national distribution of every measure.
-- uses: matched_facts
SELECT
    measure_id, measure_short, measure_category,
    count(*) AS counties_with_data,
    (round(avg(hundredths)) / 100)::DECIMAL(6, 2) AS national_avg_pct,
    (round(median(hundredths)) / 100)::DECIMAL(6, 2) AS national_median_pct,
    (round(round(quantile_cont(hundredths, 0.1), 4)) / 100)::DECIMAL(6, 2) AS p10_pct,
    (round(round(quantile_cont(hundredths, 0.9), 4)) / 100)::DECIMAL(6, 2) AS p90_pct,
    ((max(hundredths) - min(hundredths)) / 100)::DECIMAL(7, 2) AS national_range
FROM matched_facts
GROUP BY ALL
