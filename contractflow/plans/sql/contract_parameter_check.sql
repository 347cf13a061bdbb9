WITH contracts AS (
    SELECT *, upper(coalesce(medium, 'DB')) AS goes_to,
           (SELECT count(*) FROM feed_locations l WHERE l.contract_id = c.contract_id) AS places,
           (SELECT count(*) FROM feed_locations l
            WHERE l.contract_id = c.contract_id AND coalesce(timezone, '') = '') AS zoneless
    FROM feed_contracts c)
SELECT contract_id, problem, contract_name, CASE WHEN problem = 'no_timezone' THEN zoneless ELSE 1 END AS affected
FROM contracts,
     LATERAL (VALUES ('no_dates', date_start IS NULL OR date_end IS NULL),
                     ('reversed_dates', date_end < date_start),
                     ('unknown_medium', goes_to NOT IN ('DB', 'CSV')),
                     ('no_staging_target', goes_to = 'DB' AND coalesce(lower(staging_schema), '') != 'stg'),
                     ('no_csv_path', goes_to = 'CSV' AND coalesce(data_csv_file, '') = ''),
                     ('no_url', feed_kind = 'weather' AND coalesce(contract_url, '') = ''),
                     ('no_locations', feed_kind = 'weather' AND places = 0),
                     ('no_timezone', feed_kind = 'weather' AND zoneless > 0),
                     ('no_base_currency', feed_kind = 'fx' AND coalesce(base_currency, '') = ''),
                     ('no_currencies', feed_kind = 'fx' AND coalesce(list_count(currencies), 0) = 0)
             ) AS checks (problem, found)
WHERE found
