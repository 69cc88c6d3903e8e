-- The fact rows of counties with census figures. Means are taken of whole hundredths, so that an
-- exact half stays one.
-- uses: build_health_fact
SELECT
    *,
    (100 * prevalence_pct)::BIGINT AS hundredths,
    measure_id
        IN ('DIABETES', 'OBESITY', 'BPHIGH', 'CHD', 'STROKE', 'COPD', 'CASTHMA', 'DEPRESSION')
        AS is_core
FROM build_health_fact
WHERE has_acs_data
