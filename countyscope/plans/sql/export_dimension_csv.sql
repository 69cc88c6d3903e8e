-- The numbered records of the dimension extract. CSV cannot tell empty text from null.
-- uses: build_county_dimension
SELECT
    row_number() OVER (ORDER BY county_fips) AS line_no,
    * REPLACE (
        nullif(county_name, '') AS county_name,
        nullif(state_name, '') AS state_name,
        nullif(state_fips, '') AS state_fips
    )
FROM build_county_dimension
