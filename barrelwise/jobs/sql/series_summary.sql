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
upto AS (SELECT * FROM daily WHERE price_date <= DATE '2026-12-31'),
codes AS (
    SELECT trim(code) AS commodity_code FROM energy_commodities
    UNION SELECT commodity_code FROM upto
),
per AS (
    SELECT commodity_code, count(*) AS points, max(price_date) AS latest_date,
           arg_max(price_value, price_date) AS latest_price,
           arg_max(source, price_date) AS latest_source
    FROM upto GROUP BY commodity_code
)
SELECT c.commodity_code, 'daily' AS frequency, coalesce(p.points, 0) AS points,
       p.latest_date, p.latest_price, p.latest_source
FROM codes c LEFT JOIN per p USING (commodity_code)
