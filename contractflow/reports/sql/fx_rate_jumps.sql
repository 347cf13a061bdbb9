SELECT *, CASE WHEN count(log_return) OVER recent = 20 THEN stddev_samp(log_return) OVER recent END AS volatility,
       coalesce(log_return > 0.1 OR log_return < -0.1, false) AS is_jump
FROM (SELECT currency, date, base_currency,
             ln(exchange_rate / lag(exchange_rate)
                 OVER (PARTITION BY currency, base_currency ORDER BY date)) AS log_return
      FROM ({{daily_rates}}))
WINDOW recent AS (PARTITION BY currency, base_currency ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
