-- Every published estimate beside that of each bordering county, in hundredths.
-- uses: stage_estimates, county_borders
SELECT
    ours.county_fips, ours.measure_id, neighbour_fips,
    (100 * ours.prevalence_pct)::BIGINT AS own, (100 * theirs.prevalence_pct)::BIGINT AS other
FROM stage_estimates AS ours
JOIN county_borders USING (county_fips)
JOIN stage_estimates AS theirs
    ON theirs.county_fips = neighbour_fips AND theirs.measure_id = ours.measure_id
WHERE own IS NOT NULL AND other IS NOT NULL
