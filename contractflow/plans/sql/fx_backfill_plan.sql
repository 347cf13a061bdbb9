WITH wanted AS (
    SELECT *, row_number() OVER (PARTITION BY contract_id, currency ORDER BY date) AS working_day
    FROM (SELECT contract_id, currency,
                 unnest(generate_series(date_start, least(date_end, DATE '2026-01-15'), INTERVAL 1 DAY))::DATE AS date
          FROM (SELECT *, unnest(list_distinct(currencies)) AS currency FROM feed_contracts)
          WHERE feed_kind = 'fx' AND date_end IS NOT NULL)
    WHERE isodow(date) <= 5),
missing AS (
    SELECT *, working_day - row_number() OVER (PARTITION BY contract_id, currency ORDER BY date) AS streak
    FROM wanted ANTI JOIN fx_facts USING (currency, date))
SELECT contract_id, currency, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS working_days
FROM missing
GROUP BY contract_id, currency, streak
