WITH compared AS (
    SELECT *, (base_currency, exchange_rate) IS DISTINCT FROM lag((base_currency, exchange_rate)) OVER arrival AS opens,
           row_number() OVER arrival AS turn
    FROM ({{rate_observations}})
    WHERE allowed AND date IS NOT NULL AND length(currency) <= 255 AND length(base_currency) <= 255
    WINDOW arrival AS (PARTITION BY date, currency ORDER BY fetched_at, response_id, obs_index)),
numbered AS (SELECT *, (sum(opens::INT) OVER (PARTITION BY date, currency ORDER BY turn))::INT AS version FROM compared)
SELECT *, lead(valid_from) OVER (PARTITION BY date, currency ORDER BY version) AS valid_to
FROM (SELECT date, currency, version, base_currency, exchange_rate, count(*) AS deliveries,
             min(fetched_at) AS valid_from
      FROM numbered
      GROUP BY ALL)
