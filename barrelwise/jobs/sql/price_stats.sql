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
), stats AS (
    SELECT commodity_code, min(price_date) AS first_date, max(price_date) AS last_date,
           round(CAST(avg(CAST(price_value AS DECIMAL(30,10))) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_price_30d,
           round(CAST(stddev_samp(price_value) AS DECIMAL(38,12)), 2)::DOUBLE AS std_dev_30d,
           CASE WHEN NOT coalesce(stddev_samp(price_value) > 0, false) THEN 0.0
                WHEN avg(price_value) = 0 THEN NULL
                ELSE round(CAST(stddev_samp(price_value) / avg(price_value) * 100 AS DECIMAL(38,12)), 2)::DOUBLE END
               AS coefficient_of_variation_pct
    FROM win GROUP BY commodity_code
)
SELECT * FROM stats
