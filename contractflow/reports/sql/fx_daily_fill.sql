WITH rates AS ({{daily_rates}})
SELECT d.currency, d.base_currency, d.date, exchange_rate, r.date AS rate_date, (d.date - r.date)::INT AS age_days,
       age_days > 0 AND isodow(d.date) <= 5 AS missed_workday
FROM (SELECT currency, base_currency, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
      FROM rates
      GROUP BY currency, base_currency) d
ASOF JOIN rates r ON r.currency = d.currency AND r.base_currency = d.base_currency AND r.date <= d.date
