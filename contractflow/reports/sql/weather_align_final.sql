SELECT * REPLACE (CASE WHEN NOT code_cast_failed THEN weather_code END AS weather_code)
FROM (SELECT row_id, batch_id, TIMESTAMP '2026-01-15 12:00:00' AS load_dts, city, date, {{weather_variables}},
             batch_id IN (
                 SELECT batch_id
                 FROM (SELECT batch_id, weather_code AS code FROM weather_raw)
                 WHERE regexp_full_match(code, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   AND isfinite(try_cast(code AS DOUBLE))
                   AND length(replace(regexp_extract(code, '^[ +-]*([0-9.]*[1-9])', 1), '.', ''))
                       > greatest(0, length(regexp_extract(code, '^[ +-]*([0-9]*)', 1))
                                     + coalesce(try_cast(regexp_extract(code, '[eE](.*)', 1) AS DOUBLE), 0))
             ) AS code_cast_failed
      FROM ({{typed_deliveries}}))
