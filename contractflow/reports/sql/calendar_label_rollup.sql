SELECT label_kind, label, count(*) AS line_count, count(*) FILTER (WHERE is_weekend) AS weekend_lines,
       sum(l_quantity) FILTER (WHERE isfinite(l_quantity)) AS quantity, min(date_id) AS first_date,
       max(date_id) AS last_date
FROM (SELECT date_id, l_quantity, {{calendar_attributes}}
      FROM (SELECT l_shipdate::DATE AS date_id, l_quantity FROM lineitem))
UNPIVOT (label FOR label_kind IN (atr_month, atr_week, atr_week_iso))
GROUP BY label_kind, label
