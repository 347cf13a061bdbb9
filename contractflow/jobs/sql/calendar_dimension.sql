SELECT date_id, {{calendar_attributes}}
FROM (SELECT unnest(generate_series(make_date(year(min(date)), 1, 1), make_date(year(max(date)), 12, 31),
                                    INTERVAL 1 DAY))::DATE AS date_id
      FROM (SELECT o_orderdate::DATE AS date FROM orders UNION ALL SELECT date FROM weather_facts))
