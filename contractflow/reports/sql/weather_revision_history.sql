WITH compared AS (
    SELECT *, struct_pack({{weather_variables}}) IS DISTINCT FROM lag(struct_pack({{weather_variables}}))
              OVER (PARTITION BY city, date ORDER BY received_at, row_id) AS opens
    FROM ({{valid_deliveries}})),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY city, date ORDER BY received_at, row_id))::INT AS version
    FROM compared)
SELECT *, lead(valid_from) OVER (PARTITION BY city, date ORDER BY version) AS valid_to
FROM (SELECT city, date, version, {{weather_variables}}, count(*) AS deliveries, min(received_at) AS valid_from
      FROM numbered
      GROUP BY ALL)
