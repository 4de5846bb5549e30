WITH accepted AS (
    SELECT trim(commodity_code) AS commodity_code, commodity_name,
           try_cast(price_date AS DATE) AS price_date, price_value,
           trim(source) AS source, ingested_at
    FROM price_landing
    WHERE regexp_full_match(price_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(price_date AS DATE) IS NOT NULL
      AND price_value IS NOT NULL AND isfinite(price_value)
),
series AS (
    SELECT commodity_code, commodity_name, price_date, price_value, source, ingested_at
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY commodity_code, price_date, source
                 ORDER BY ingested_at DESC, price_value DESC, commodity_name DESC) AS rn
          FROM accepted)
    WHERE rn = 1
)
SELECT * FROM series
