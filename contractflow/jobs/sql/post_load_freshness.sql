WITH held AS (
    SELECT 'weather' AS feed_kind, city AS series, date, true AS earlier FROM weather_facts
    UNION ALL SELECT 'fx', currency, date, true FROM fx_facts
    UNION ALL SELECT 'weather', city, date, false FROM ({{weather_to_warehouse}})
    UNION ALL SELECT 'fx', currency, date, false FROM ({{fx_to_warehouse}}))
SELECT contract_id, series, due_date,
       (count(DISTINCT date) FILTER (earlier AND date BETWEEN date_start AND due_date))::INT AS days_before,
       (count(DISTINCT date) FILTER (date BETWEEN date_start AND due_date))::INT AS days_after,
       max(date) FILTER (earlier) AS last_date_before, max(date) AS last_date_after,
       CASE WHEN max(date) IS NOT NULL THEN greatest(due_date - max(date), 0)::INT END AS lag_days
FROM ({{feed_freshness}}) JOIN feed_contracts USING (contract_id) LEFT JOIN held USING (feed_kind, series)
GROUP BY contract_id, series, due_date
