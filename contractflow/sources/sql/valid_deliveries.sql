SELECT DISTINCT * FROM ({{typed_deliveries}}) WHERE length(city) <= 255 AND date IS NOT NULL
