SELECT * FROM weather_facts QUALIFY id = max(id) OVER (PARTITION BY city, date)
