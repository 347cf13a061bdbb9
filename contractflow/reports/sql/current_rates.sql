SELECT * FROM fx_facts QUALIFY id = max(id) OVER (PARTITION BY date, currency)
