WITH days AS (
    SELECT *, unnest(range(1, 8))::INT AS week_start, make_date(year(ship_date), 1, 1) AS new_year,
           make_date(year(ship_date), 12, 31) AS year_end
    FROM (SELECT l_shipdate::DATE AS ship_date, count(*) AS line_count
          FROM lineitem WHERE l_shipdate IS NOT NULL GROUP BY 1)),
weeks AS (SELECT *, new_year - ((isodow(new_year) - week_start + 7) % 7)::INT AS first_week_began FROM days)
SELECT ship_date, week_start, line_count, ((isodow(ship_date) - week_start + 7) % 7 + 1)::INT AS day_of_week,
       ((ship_date - first_week_began) // 7 + 1)::INT AS week, ship_date - (day_of_week - 1) AS first_of_week,
       first_of_week + 6 AS last_of_week, (year_end - first_week_began) // 7 + 1 = 53 AS has_53_weeks,
       weekofyear(ship_date)::INT AS iso_week, weekofyear(year_end) = 53 AS has_53_iso_weeks,
       isodow(ship_date) >= 6 AS is_weekend
FROM weeks
