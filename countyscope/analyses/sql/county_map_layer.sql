-- Each county's colour class, and its distance to the highest county of its state.
-- uses: build_health_fact
SELECT
    county_fips, measure_id, county_name, state_abbr, prevalence_pct, national_pct_rank,
    CASE WHEN prevalence_pct IS NOT NULL THEN ntile(10) OVER (
        PARTITION BY measure_id, prevalence_pct IS NULL ORDER BY prevalence_pct, county_fips
    )::INT END AS map_class,
    max(prevalence_pct) OVER (PARTITION BY measure_id, state_abbr) AS state_max_pct,
    state_max_pct - prevalence_pct AS below_state_max
FROM build_health_fact
WHERE measure_id IS NOT NULL
