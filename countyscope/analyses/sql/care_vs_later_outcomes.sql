-- The core conditions of 2023 by the counties' tier of preventive care in 2022.
-- uses: crude_by_year, stage_demographics
WITH tiers AS (
    SELECT
        care.measure_id AS care_measure, later.measure_id AS outcome_measure,
        CASE
            WHEN care.prevalence_pct < 50 THEN 1
            WHEN care.prevalence_pct < 60 THEN 2
            WHEN care.prevalence_pct < 70 THEN 3
            ELSE 4
        END AS care_tier,
        count(*) AS county_count,
        sum((100 * care.prevalence_pct)::BIGINT) AS care_total,
        sum((100 * later.prevalence_pct)::BIGINT) AS total
    FROM crude_by_year AS care
    JOIN crude_by_year AS later USING (county_fips)
    JOIN stage_demographics USING (county_fips)
    WHERE care.data_year = 2022 AND care.measure_id IN ('DENTAL', 'COLON_SCREEN', 'MAMMOUSE')
        AND later.data_year = 2023 AND later.measure_id IN (
            'DIABETES', 'OBESITY', 'BPHIGH', 'CHD', 'STROKE', 'COPD', 'CASTHMA', 'DEPRESSION'
        )
        AND care.prevalence_pct IS NOT NULL AND later.prevalence_pct IS NOT NULL
    GROUP BY ALL
)
SELECT
    care_measure, outcome_measure, care_tier, county_count,
    (round(care_total / county_count) / 100)::DECIMAL(6, 2) AS avg_care_pct,
    (round(total / county_count) / 100)::DECIMAL(6, 2) AS avg_outcome_pct,
    (round(
        (total * sum(county_count) OVER pair - sum(total) OVER pair * county_count)
        / (county_count * sum(county_count) OVER pair)
    ) / 100)::DECIMAL(7, 2) AS gap_to_all
FROM tiers
WINDOW pair AS (PARTITION BY care_measure, outcome_measure)
