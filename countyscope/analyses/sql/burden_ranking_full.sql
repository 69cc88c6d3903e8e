-- Every county's mean over the core conditions, ranked and placed in a decile.
-- uses: matched_facts
SELECT
    county_fips,
    count(*)::INT AS measures_present,
    (round(avg(hundredths)) / 100)::DECIMAL(6, 2) AS burden_index,
    rank() OVER (ORDER BY burden_index DESC) AS national_burden_rank,
    ntile(10) OVER (ORDER BY burden_index, county_fips)::INT AS burden_decile
FROM matched_facts
WHERE is_core AND hundredths IS NOT NULL
GROUP BY county_fips
