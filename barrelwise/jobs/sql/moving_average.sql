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
SELECT commodity_code, price_date,
       CASE WHEN count(*) OVER f = 20
            THEN round(CAST(avg(CAST(price_value AS DECIMAL(30,10))) OVER f AS DECIMAL(38,10)), 2)::DOUBLE END AS moving_avg
FROM daily
WINDOW f AS (PARTITION BY commodity_code ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
