-- Leaves out id
WITH winners AS (
    SELECT date, currency, base_currency, exchange_rate, TIMESTAMP '2026-01-15 12:00:00' AS load_dts, source_system
    FROM ({{rate_observations}})
    WHERE allowed AND date IS NOT NULL AND length(currency) <= 255 AND length(base_currency) <= 255
    QUALIFY row_number() OVER (
        PARTITION BY date, currency ORDER BY fetched_at DESC, response_id DESC, obs_index DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT date, currency, base_currency, exchange_rate, load_dts, source_system
FROM ({{current_rates}}) ANTI JOIN winners USING (date, currency) LEFT JOIN source_systems USING (source_id)
