SELECT *,
       CASE WHEN base_type = 'int'
             AND length(replace(regexp_extract(text, '^[ +-]*([0-9.]*[1-9])', 1), '.', ''))
                 <= greatest(0, length(regexp_extract(text, '^[ +-]*([0-9]*)', 1))
                                + coalesce(try_cast(regexp_extract(text, '[eE](.*)', 1) AS DOUBLE), 0))
            THEN try_cast(number AS INTEGER) END AS int_value,
       CASE WHEN base_type = 'float' AND isfinite(number) THEN number END AS float_value,
       CASE WHEN base_type = 'date' AND regexp_full_match(text, ' *\d{4}-\d\d-\d\d *')
            THEN try_cast(trim(text) AS DATE)::TIMESTAMP
            WHEN base_type = 'datetime'
             AND regexp_full_match(text, ' *\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)? *')
            THEN try_strptime(trim(text), ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']) END AS time_value,
       CASE WHEN base_type = 'string' THEN text END AS text_value
FROM (SELECT *, CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     THEN try_cast(text AS DOUBLE) END AS number
      FROM cells)
