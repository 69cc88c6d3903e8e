-- One row that sums up the raw census table.
SELECT
    count(*) AS row_count,
    count(DISTINCT fips) AS key_count,
    count(*) - count(nullif(median_household_income, 'NaN'::DOUBLE)) AS null_incomes,
    count(*) - count(nullif(pct_uninsured, 'NaN'::DOUBLE)) AS null_uninsured,
    median(nullif(median_household_income, 'NaN'::DOUBLE)) AS median_income,
    avg(nullif(pct_uninsured, 'NaN'::DOUBLE)) AS mean_uninsured
FROM acs_county
