SELECT table_name, row_count, coalesce(highest, 1) AS high_water, coalesce(highest + 1, 1) AS next_id
FROM (SELECT 'source_systems' AS table_name, count(*) AS row_count, max(source_id) AS highest FROM source_systems
      UNION ALL SELECT 'weather_facts', count(*), max(id) FROM weather_facts
      UNION ALL SELECT 'fx_facts', count(*), max(id) FROM fx_facts)
