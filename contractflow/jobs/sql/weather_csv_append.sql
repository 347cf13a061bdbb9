SELECT row_number() OVER (PARTITION BY dts ORDER BY row_id) - 1 AS row_index, date, nullif(city, '') AS city, dts,
       {{weather_variables}}
FROM (SELECT DISTINCT *, CASE WHEN received_at < '2025-12-01' THEN TIMESTAMP '2025-12-01 00:00:00'
                              ELSE TIMESTAMP '2026-01-15 12:00:00' END AS dts
      FROM ({{typed_deliveries}}))
