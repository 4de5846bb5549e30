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
codes(commodity_code) AS (VALUES ('WTI'), ('BRENT'), ('HH'), ('RBOB'), ('HO')),
upto AS (SELECT * FROM daily WHERE price_date <= DATE '2026-12-31'),
anch AS (
    SELECT commodity_code, arg_max(price_value, price_date) AS latest_price,
           arg_min(price_value, price_date) FILTER (
               WHERE price_date >= DATE '2026-12-31' - INTERVAL 35 DAY) AS base_price
    FROM upto GROUP BY commodity_code
),
vol AS (
    SELECT commodity_code, round(CAST(coalesce(stddev_samp(price_value), 0) * sqrt(252) * 100 AS DECIMAL(38,12)), 2)::DOUBLE AS v
    FROM upto WHERE price_date >= DATE '2026-12-31' - INTERVAL 25 DAY GROUP BY commodity_code
)
SELECT c.commodity_code, a.latest_price,
       CASE WHEN a.latest_price > 0 AND a.base_price > 0
            THEN round(CAST((a.latest_price - a.base_price) / a.base_price * 100 AS DECIMAL(38,12)), 2)::DOUBLE ELSE 0.0 END
           AS return_30d_pct,
       coalesce(v.v, 0.0) AS annualized_volatility_pct
FROM codes c LEFT JOIN anch a USING (commodity_code) LEFT JOIN vol v USING (commodity_code)
