WITH wanted AS (
    SELECT DISTINCT contract_id, city,
           unnest(generate_series(date_start, least(date_end, DATE '2026-01-10'), INTERVAL 1 DAY))::DATE AS date
    FROM feed_locations JOIN feed_contracts USING (contract_id)
    WHERE feed_kind = 'weather' AND city IS NOT NULL AND date_end IS NOT NULL),
missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY contract_id, city ORDER BY date))::INT AS streak
    FROM wanted ANTI JOIN weather_facts USING (city, date))
SELECT contract_id, city, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days
FROM missing
GROUP BY contract_id, city, streak
