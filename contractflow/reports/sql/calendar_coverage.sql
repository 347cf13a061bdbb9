WITH facts AS (SELECT date FROM weather_facts UNION ALL SELECT date FROM fx_facts),
years AS (
    SELECT unnest(range(2014, 2029)) AS year
    UNION SELECT year(date) FROM facts
    UNION SELECT year(date_id) FROM calendar_days),
days AS (
    SELECT year, date, date IN (SELECT date_id FROM calendar_days) AS stored
    FROM (SELECT year,
                 unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE AS date
          FROM years))
SELECT year::INT AS year, year BETWEEN 2014 AND 2028 AS wanted, (count(*) FILTER (WHERE stored))::INT AS stored_days,
       (count(*) FILTER (WHERE NOT stored))::INT AS missing_days, min(date) FILTER (WHERE NOT stored) AS first_missing,
       coalesce(sum(held) FILTER (WHERE NOT stored), 0)::BIGINT AS uncovered_facts,
       wanted AND missing_days > 0 AS needs_refresh
FROM days LEFT JOIN (SELECT date, count(*) AS held FROM facts GROUP BY date) USING (date)
GROUP BY days.year
