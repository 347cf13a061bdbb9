SELECT location_id, contract_id, city, contract_url AS url, latitude, longitude, date_start AS start_date,
       least(date_end, DATE '2026-01-10') AS end_date, timezone,
       (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_role, ordinal), '')
        FROM contract_columns k
        WHERE k.contract_id = c.contract_id AND column_role IN ('attribute', 'measure')
          AND column_name NOT IN ('city', 'latitude', 'longitude', 'date')) AS daily
FROM feed_locations JOIN feed_contracts c USING (contract_id)
WHERE feed_kind = 'weather' AND contract_url != '' AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND timezone != '' AND date_start <= date_end AND date_start <= DATE '2026-01-10'
