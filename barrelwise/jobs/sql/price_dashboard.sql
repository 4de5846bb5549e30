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
), lagged AS (
    SELECT commodity_code, price_date, price_value,
           CASE WHEN lag(price_value, 1) OVER w > 0 THEN round(CAST((price_value - lag(price_value, 1) OVER w)
                / lag(price_value, 1) OVER w * 100 AS DECIMAL(38,12)), 2)::DOUBLE END AS daily_return_pct,
           CASE WHEN lag(price_value, 20) OVER w > 0 THEN round(CAST((price_value - lag(price_value, 20) OVER w)
                / lag(price_value, 20) OVER w * 100 AS DECIMAL(38,12)), 2)::DOUBLE END AS return_20d_pct
    FROM win
    WINDOW w AS (PARTITION BY commodity_code ORDER BY price_date)
), ldr AS (
    SELECT s.*, l.daily_return_pct, l.return_20d_pct
    FROM stats s
    LEFT JOIN lagged l ON l.commodity_code = s.commodity_code
        AND l.price_date = (SELECT max(price_date) FROM win)
), dim AS (
    SELECT code, name, energy_type, unit FROM (
        SELECT trim(code) AS code, name, energy_type, unit, row_number() OVER (
            PARTITION BY trim(code) ORDER BY updated_at DESC, name ASC) AS rn
        FROM energy_commodities)
    WHERE rn = 1
),
latest AS (
    SELECT commodity_code, arg_max(price_value, price_date) AS latest_price,
           max(price_date) AS latest_date
    FROM win GROUP BY commodity_code
)
SELECT r.commodity_code,
       coalesce(nullif(d.name, ''), r.commodity_code) AS commodity_name,
       coalesce(nullif(d.energy_type, ''), 'Unknown') AS energy_type,
       l.latest_price,
       coalesce(nullif(d.unit, ''), 'USD/barrel') AS unit,
       r.avg_price_30d, r.std_dev_30d, r.coefficient_of_variation_pct,
       r.daily_return_pct, r.return_20d_pct, l.latest_date
FROM ldr r
JOIN latest l USING (commodity_code)
LEFT JOIN dim d ON d.code = r.commodity_code
ORDER BY l.latest_price DESC NULLS LAST, r.commodity_code
