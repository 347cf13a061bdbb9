SELECT city, date, (SELECT coalesce(max(id), 0) FROM weather_facts) + row_number() OVER (ORDER BY date, city) AS id
FROM (SELECT city, date FROM ({{valid_deliveries}}) EXCEPT SELECT city, date FROM weather_facts)
