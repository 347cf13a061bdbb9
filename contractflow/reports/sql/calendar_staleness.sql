WITH stored AS (
    SELECT * FROM (SELECT date_id, COLUMNS(* EXCLUDE (date_id))::VARCHAR FROM calendar_days)
    UNPIVOT INCLUDE NULLS (found FOR attribute IN (COLUMNS(* EXCLUDE (date_id))))),
computed AS (
    SELECT * FROM (SELECT date_id, COLUMNS(* EXCLUDE (date_id))::VARCHAR
                   FROM (SELECT date_id, {{calendar_attributes}} FROM (SELECT date_id FROM calendar_days)))
    UNPIVOT (correct FOR attribute IN (COLUMNS(* EXCLUDE (date_id))))),
facts AS (
    SELECT date AS date_id, count(*) AS held
    FROM (SELECT date FROM weather_facts UNION ALL SELECT date FROM fx_facts)
    GROUP BY date)
SELECT attribute, count(*) - count(found) AS null_days, count(*) FILTER (WHERE found != correct) AS wrong_days,
       min(date_id) FILTER (WHERE found IS DISTINCT FROM correct) AS first_stale,
       coalesce(sum(held) FILTER (WHERE found IS DISTINCT FROM correct), 0)::BIGINT AS facts_affected
FROM stored JOIN computed USING (date_id, attribute) LEFT JOIN facts USING (date_id)
GROUP BY attribute
