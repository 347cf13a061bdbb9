-- Leaves out source_id
SELECT nullif(period, '') AS date, nullif(currency, '') AS currency, nullif(base_currency, '') AS base_currency,
       exchange_rate, nullif(source_system, '') AS source, TIMESTAMP '2026-01-15 12:00:00' AS load_dts
FROM ({{rate_observations}})
WHERE allowed
