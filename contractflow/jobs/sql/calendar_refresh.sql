WITH computed AS (
    SELECT unnest(generate_series(DATE '2014-01-01', DATE '2028-12-31', INTERVAL 1 DAY))::DATE AS date_id
    FROM (SELECT min(year) AS low, max(year) AS high FROM calendar_days)
    WHERE low IS NULL OR low > 2014 OR high < 2028)
{{merged_calendar}}
