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
)
SELECT commodity_code,
       round(CAST(coalesce(stddev_samp(price_value), 0) * sqrt(252) * 100 AS DECIMAL(38,12)), 2)::DOUBLE AS annualized_volatility_pct
FROM daily
WHERE price_date BETWEEN DATE '2026-12-31' - INTERVAL 25 DAY AND DATE '2026-12-31'
GROUP BY commodity_code
