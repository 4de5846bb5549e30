WITH accepted AS (
    SELECT trim(commodity_code) AS commodity_code, commodity_name,
           try_cast(price_date AS DATE) AS price_date, price_value,
           trim(source) AS source, ingested_at
    FROM price_landing
    WHERE regexp_full_match(price_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(price_date AS DATE) IS NOT NULL
      AND price_value IS NOT NULL AND isfinite(price_value)
),
daily AS (
    SELECT commodity_code, price_date, price_value, source
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY commodity_code, price_date
                 ORDER BY ingested_at DESC, source ASC, price_value DESC) AS rn
          FROM accepted)
    WHERE rn = 1
),
rets AS (
    SELECT commodity_code, price_date,
           CASE WHEN lag(price_value) OVER w > 0
                THEN (price_value - lag(price_value) OVER w) / lag(price_value) OVER w END AS r,
           row_number() OVER w AS rn
    FROM daily
    WINDOW w AS (PARTITION BY commodity_code ORDER BY price_date)
)
SELECT commodity_code, price_date,
       CASE WHEN rn > 20 AND count(r) OVER f > 0
            THEN round(CAST(stddev_pop(r) OVER f * sqrt(252) * 100 AS DECIMAL(38,12)), 2)::DOUBLE ELSE 0.0 END AS volatility_pct
FROM rets
WINDOW f AS (PARTITION BY commodity_code ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
