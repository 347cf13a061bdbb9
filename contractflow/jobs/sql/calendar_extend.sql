WITH stored AS (SELECT coalesce(year(min(date_id)), 2029) AS low, year(max(date_id)) AS high FROM calendar_days),
computed AS (
    SELECT unnest(generate_series(DATE '2014-01-01', make_date(low - 1, 12, 31), INTERVAL 1 DAY))::DATE AS date_id
    FROM stored
    UNION ALL
    SELECT unnest(generate_series(make_date(high + 1, 1, 1), DATE '2028-12-31', INTERVAL 1 DAY))::DATE FROM stored)
{{merged_calendar}}
