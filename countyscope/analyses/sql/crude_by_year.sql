-- The latest crude version of every county, measure and year.
-- uses: typed_estimates
SELECT DISTINCT ON (county_fips, measure_id, data_year) *
FROM typed_estimates
WHERE value_type_id = 'CrdPrv'
ORDER BY updated_at DESC, row_id DESC
