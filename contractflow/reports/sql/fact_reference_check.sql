WITH facts AS (
    SELECT 'weather_facts' AS fact_table, id, city AS series, date, source_id,
           EXISTS (SELECT 1 FROM feed_locations l WHERE l.city = f.city) AS listed
    FROM weather_facts f
    UNION ALL
    SELECT 'fx_facts', id, currency, date, source_id,
           EXISTS (SELECT 1 FROM feed_contracts WHERE list_contains(currencies, f.currency))
    FROM fx_facts f)
SELECT fact_table, problem, offender, count(*) AS row_count, min(id) AS first_id
FROM (SELECT fact_table, id, 'unknown_source' AS problem, source_id::VARCHAR AS offender
      FROM facts ANTI JOIN source_systems USING (source_id)
      UNION ALL
      SELECT fact_table, id, 'date_not_in_calendar', date::VARCHAR FROM facts ANTI JOIN calendar_days ON date = date_id
      UNION ALL
      SELECT fact_table, id, 'unlisted_series', series FROM facts WHERE NOT listed
      UNION ALL
      SELECT fact_table, id, 'repeated_key', series FROM facts
      QUALIFY id < max(id) OVER (PARTITION BY fact_table, series, date))
GROUP BY ALL
