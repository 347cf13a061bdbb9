WITH remaining AS (
    SELECT contract_id, batch_id, source_system || ' | ' || contract_name AS label
    FROM (SELECT contract_id, batch_id, min(received_at) AS arrived FROM weather_raw GROUP BY ALL)
    JOIN feed_contracts USING (contract_id)
    QUALIFY NOT truncate_before_load
         OR row_number() OVER (PARTITION BY contract_id ORDER BY arrived DESC, batch_id DESC) = 1)
SELECT row_id, contract_id, batch_id, city, date, {{weather_variables}}, label AS source
FROM ({{valid_deliveries}}) JOIN remaining USING (contract_id, batch_id)
