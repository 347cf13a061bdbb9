SELECT response_id, contract_id, city, start_date, end_date,
       (greatest(end_date - start_date + 1, 0) - count(DISTINCT asked_day))::INT AS missing_days,
       (count(asked_day) - count(DISTINCT asked_day))::INT AS repeated_days,
       (count(date) - count(asked_day))::INT AS unasked_days,
       (count(day_index) - count(date))::INT AS unreadable_days
FROM (SELECT *, CASE WHEN date BETWEEN start_date AND end_date THEN date END AS asked_day
      FROM (SELECT DISTINCT response_id, contract_id, city, start_date, end_date
            FROM ({{weather_answers}})
            WHERE reason IS NULL)
      LEFT JOIN (SELECT DISTINCT response_id, day_index, date FROM ({{answered_days}})) USING (response_id))
GROUP BY response_id, contract_id, city, start_date, end_date
HAVING missing_days + repeated_days + unasked_days + unreadable_days > 0
