WITH computed AS (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS date_id)
{{merged_calendar}}
