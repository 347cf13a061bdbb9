SELECT row_id, batch_id, CASE WHEN backfilled THEN source_system || ' | ' || contract_name ELSE source END AS source,
       backfilled
FROM (SELECT *, count(source) OVER (PARTITION BY batch_id) = 0 AS backfilled FROM weather_raw)
LEFT JOIN feed_contracts USING (contract_id)
