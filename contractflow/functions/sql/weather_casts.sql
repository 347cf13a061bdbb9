CASE WHEN regexp_full_match(date, ' *\d{4}-\d\d-\d\d *') THEN try_cast(trim(date) AS DATE) END AS date,
CASE WHEN regexp_full_match(weather_code, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND length(replace(regexp_extract(weather_code, '^[ +-]*([0-9.]*[1-9])', 1), '.', ''))
          <= greatest(0, length(regexp_extract(weather_code, '^[ +-]*([0-9]*)', 1))
                         + coalesce(try_cast(regexp_extract(weather_code, '[eE](.*)', 1) AS DOUBLE), 0))
     THEN try_cast(try_cast(weather_code AS DOUBLE) AS INTEGER) END AS weather_code,
CASE WHEN regexp_full_match(COLUMNS('_(max|min|mean|sum|duration)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(COLUMNS('_(max|min|mean|sum|duration)$') AS DOUBLE))
     THEN try_cast(COLUMNS('_(max|min|mean|sum|duration)$') AS DOUBLE) END,
CASE WHEN regexp_full_match(COLUMNS('^sun'), ' *\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)? *')
     THEN try_strptime(trim(COLUMNS('^sun')), ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']) END
