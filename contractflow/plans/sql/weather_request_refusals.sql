SELECT location_id, contract_id, city,
       CASE WHEN coalesce(contract_url, '') = '' THEN 'no_url'
            WHEN date_start IS NULL OR date_end IS NULL THEN 'no_dates'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
            WHEN coalesce(timezone, '') = '' THEN 'no_timezone'
            ELSE 'empty_window' END AS reason
FROM feed_locations JOIN feed_contracts USING (contract_id)
WHERE feed_kind = 'weather' AND location_id NOT IN (SELECT location_id FROM ({{weather_request_plan}}))
