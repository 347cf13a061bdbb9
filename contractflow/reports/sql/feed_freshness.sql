WITH wanted AS (
    SELECT DISTINCT contract_id, city AS series, date_start, date_end, least(date_end, DATE '2026-01-10') AS due_date,
           (SELECT max(date) FROM weather_facts f WHERE f.city = l.city) AS last_date
    FROM feed_locations l JOIN feed_contracts USING (contract_id)
    WHERE feed_kind = 'weather' AND city IS NOT NULL
    UNION ALL
    SELECT contract_id, series, date_start, date_end, least(date_end, DATE '2026-01-15'),
           (SELECT max(date) FROM fx_facts WHERE currency = series)
    FROM (SELECT *, unnest(list_distinct(currencies)) AS series FROM feed_contracts WHERE feed_kind = 'fx'))
SELECT contract_id, series, due_date, last_date,
       CASE WHEN last_date IS NOT NULL THEN greatest(due_date - last_date, 0)::INT END AS lag_days,
       CASE WHEN greatest(date_start, last_date + 1) <= due_date
           THEN greatest(date_start, last_date + 1) END AS next_start
FROM wanted
WHERE date_start IS NOT NULL AND date_end IS NOT NULL
