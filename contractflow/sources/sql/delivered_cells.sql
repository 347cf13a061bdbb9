SELECT row_id, contract_id, column_name, text, typed
FROM (SELECT DISTINCT * FROM weather_raw)
     UNPIVOT INCLUDE NULLS (text FOR column_name IN (date, {{weather_variables}}))
JOIN (SELECT row_id, column_name, typed
      FROM (SELECT DISTINCT row_id, COLUMNS(* EXCLUDE (row_id)) IS NOT NULL FROM ({{typed_deliveries}}))
      UNPIVOT (typed FOR column_name IN (date, {{weather_variables}})))
USING (row_id, column_name)
