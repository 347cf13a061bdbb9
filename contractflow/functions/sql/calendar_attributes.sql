day(date_id)::INT AS day,
CASE WHEN day(date_id) // 10 = 1 THEN 'th'
     ELSE ['th', 'st', 'nd', 'rd', 'th', 'th', 'th', 'th', 'th', 'th'][day(date_id) % 10 + 1] END AS day_suffix,
dayname(date_id) AS day_name,
(dayofweek(date_id) + 1)::INT AS day_of_week,
dayofyear(date_id)::INT AS day_of_year,
strftime(date_id, '%U')::INT + (dayofweek(make_date(year(date_id), 1, 1)) != 0)::INT AS week,
weekofyear(date_id)::INT AS iso_week,
month(date_id)::INT AS month,
monthname(date_id) AS month_name,
quarter(date_id)::INT AS quarter,
year(date_id)::INT AS year,
date_trunc('month', date_id)::DATE AS first_of_month,
last_day(date_id) AS last_of_month,
date_trunc('month', date_id + INTERVAL 1 MONTH)::DATE AS first_of_next_month,
last_day(date_id + INTERVAL 1 MONTH) AS last_of_next_month,
make_date(year(date_id), 1, 1) AS first_of_year,
make_date(year(date_id), 12, 31) AS last_of_year,
year(date_id) % 4 = 0 AND (year(date_id) % 100 != 0 OR year(date_id) % 400 = 0) AS is_leap_year,
NOT (is_leap_year AND dayname(first_of_year) = 'Saturday') AS has_53_weeks,
weekofyear(last_of_year) = 53 AS has_53_iso_weeks,
strftime(date_id, '%m%Y') AS mmyyyy,
strftime(date_id, '%m/%d/%Y') AS style101,
strftime(date_id, '%d/%m/%Y') AS style103,
strftime(date_id, '%Y%m%d') AS style112,
strftime(date_id, '%Y-%m-%d') AS style120,
isodow(date_id) >= 6 AS is_weekend,
date_id - dayofweek(date_id)::INT AS first_of_week,
date_id + (6 - dayofweek(date_id))::INT AS last_of_week,
strftime(date_id, '%Y-%m') AS atr_month,
atr_month || '-W' || lpad(week::VARCHAR, 2, '0') AS atr_week,
strftime(date_id, '%Y-IW%V') AS atr_week_iso
