-- Which raw table holds each county key.
WITH estimates AS (
    SELECT locationid, count(*) AS found
    FROM places_county
    WHERE locationid IS NOT NULL
    GROUP BY ALL
)
SELECT
    coalesce(locationid, fips) AS county_key,
    if(fips IS NULL, 'estimates_only', if(found IS NULL, 'census_only', 'both'))
        AS found_in,
    coalesce(found, 0) AS estimate_rows,
    regexp_matches(county_key, '^(0[1-9]|[1-4][0-9]|5[0-6])')
        AND county_key[1:2] NOT IN ('03', '07', '14', '43', '52') AS valid_state,
    lpad(county_key, 11, '0') IN (
        SELECT lpad(locationid, 11, '0') FROM estimates
        INTERSECT
        SELECT lpad(fips, 11, '0') FROM acs_county
    ) AS matches_when_padded
FROM estimates
FULL JOIN acs_county ON fips = locationid
