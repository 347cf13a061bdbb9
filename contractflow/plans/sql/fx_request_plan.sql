SELECT contract_id, coalesce(frequency, 'D') || '..' || base_currency || '.SP00.A' AS series_key,
       date_start AS start_period, date_end AS end_period,
       'https://rates.example/data/' || series_key || '?startPeriod=' || date_start || '&endPeriod=' || date_end
           || '&format=jsondata' AS url
FROM feed_contracts
WHERE feed_kind = 'fx' AND base_currency IS NOT NULL AND date_start <= date_end
