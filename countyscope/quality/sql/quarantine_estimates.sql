-- Each distinct raw row that breaks a rule, with the rules it breaks.
WITH distinct_rows AS (SELECT *, count(*) AS copies FROM places_county GROUP BY ALL)
SELECT
    row_id, locationid, measureid, year,
    concat_ws(
        ',',
        if(locationid SIMILAR TO '[0-9]{11}', NULL, 'key'),
        if(stateabbr IS NULL, 'state', NULL),
        if(measureid IN (SELECT measure_id FROM measure_catalog), NULL, 'measure'),
        if(year IS NULL, 'year', NULL),
        if(datavaluetypeid = 'CrdPrv', NULL, 'value_type'),
        if(nullif(data_value, 'NaN'::DOUBLE) NOT BETWEEN 0 AND 100, 'range', NULL),
        if(row_number() OVER latest_first > 1, 'superseded', NULL)
    ) AS reasons,
    copies
FROM distinct_rows
WINDOW latest_first AS (
    PARTITION BY locationid, measureid, year ORDER BY updated_at DESC, row_id DESC
)
QUALIFY reasons <> ''
