SELECT payload_id, series_id,
       CASE series_id WHEN 'DCOILWTICO' THEN 'WTI' WHEN 'DCOILBRENTEU' THEN 'BRENT'
                      WHEN 'DHHNGSP' THEN 'HH' END AS commodity_code,
       fetched_at,
       CASE WHEN regexp_full_match(observations[1].date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(observations[1].date AS DATE) END AS observation_date,
       CASE WHEN regexp_full_match(trim(observations[1].value),
                                   '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(trim(observations[1].value) AS DOUBLE))
            THEN try_cast(trim(observations[1].value) AS DOUBLE) END AS price_value
FROM fred_payloads
