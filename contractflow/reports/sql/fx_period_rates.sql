SELECT currency, base_currency, period_kind, date_trunc(period_kind, date)::DATE AS period_start,
       count(*)::INT AS quoted_days, first(exchange_rate ORDER BY date) AS opening_rate,
       last(exchange_rate ORDER BY date) AS closing_rate, max(date) AS closing_date, avg(exchange_rate) AS average_rate,
       min(exchange_rate) AS low_rate, max(exchange_rate) AS high_rate
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period_kind FROM ({{daily_rates}}))
GROUP BY currency, base_currency, period_kind, period_start
