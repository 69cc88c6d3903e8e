-- Each border between two counties, once in either direction.
WITH listed AS (
    SELECT lpad(county_fips, 11, '0') AS one, lpad(neighbour_fips, 11, '0') AS other
    FROM county_adjacency
)
SELECT one AS county_fips, other AS neighbour_fips FROM listed WHERE one <> other
UNION
SELECT other, one FROM listed WHERE one <> other
