-- The row that counts for each county and measure, with its version.
-- uses: typed_estimates
SELECT DISTINCT ON (county_fips, measure_id) *
FROM typed_estimates
ORDER BY data_year DESC NULLS FIRST, updated_at DESC, row_id DESC
