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
), win AS (
    SELECT * FROM daily
    WHERE price_date BETWEEN DATE '2026-12-31' - INTERVAL 30 DAY AND DATE '2026-12-31'
), lagged AS (
    SELECT commodity_code, price_date, price_value,
           CASE WHEN lag(price_value, 1) OVER w > 0 THEN round(CAST((price_value - lag(price_value, 1) OVER w)
                / lag(price_value, 1) OVER w * 100 AS DECIMAL(38,12)), 2)::DOUBLE END AS daily_return_pct,
           CASE WHEN lag(price_value, 20) OVER w > 0 THEN round(CAST((price_value - lag(price_value, 20) OVER w)
                / lag(price_value, 20) OVER w * 100 AS DECIMAL(38,12)), 2)::DOUBLE END AS return_20d_pct
    FROM win
    WINDOW w AS (PARTITION BY commodity_code ORDER BY price_date)
)
SELECT * FROM lagged
