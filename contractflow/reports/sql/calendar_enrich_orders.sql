SELECT o_orderkey, day, day_suffix, day_name, day_of_year, month, month_name, quarter, year, first_of_month,
       last_of_month, first_of_next_month, last_of_next_month, first_of_year, last_of_year, is_leap_year, mmyyyy,
       style101, style103, style112, style120
FROM (SELECT o_orderkey, {{calendar_attributes}} FROM (SELECT o_orderkey, o_orderdate::DATE AS date_id FROM orders))
