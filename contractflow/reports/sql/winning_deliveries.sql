SELECT * FROM ({{valid_deliveries}})
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY received_at DESC, row_id DESC) = 1
