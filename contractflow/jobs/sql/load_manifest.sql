SELECT target_table || '_' || year(date) || '.csv' AS file, target_table, count(*) AS row_count,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT source_id) AS sources,
       TIMESTAMP '2026-01-15 12:00:00' AS dump_dts
FROM (SELECT 'weather_facts' AS target_table, date, source_id FROM weather_facts
      UNION ALL SELECT 'fx_facts', date, source_id FROM fx_facts)
GROUP BY file, target_table
