SELECT row_id, source_system || ' | ' || contract_name AS source, city, date, {{weather_variables}}
FROM ({{typed_deliveries}}) LEFT JOIN feed_contracts USING (contract_id)
