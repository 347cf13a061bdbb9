SELECT date_id, CASE WHEN date_id IN (SELECT date_id FROM calendar_days) THEN 'updated' ELSE 'inserted' END AS action,
       year, day_name, day_of_week, week, iso_week, is_weekend, atr_month
FROM (SELECT date_id, {{calendar_attributes}} FROM computed)
UNION ALL
SELECT date_id, 'kept', year, day_name, day_of_week, week, iso_week, is_weekend, atr_month
FROM calendar_days ANTI JOIN computed USING (date_id)
