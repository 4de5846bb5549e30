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
), dim AS (
    SELECT code, name, energy_type, unit FROM (
        SELECT trim(code) AS code, name, energy_type, unit, row_number() OVER (
            PARTITION BY trim(code) ORDER BY updated_at DESC, name ASC) AS rn
        FROM energy_commodities)
    WHERE rn = 1
),
rows AS (
    SELECT *, row_number() OVER (PARTITION BY commodity_code ORDER BY price_date DESC) AS rk
    FROM daily
    WHERE commodity_code IN ('WTI', 'BRENT', 'HH', 'RBOB', 'HO')
      AND price_date BETWEEN DATE '2026-12-31' - INTERVAL 30 DAY AND DATE '2026-12-31'
),
agg AS (
    SELECT commodity_code,
           max(price_value) FILTER (WHERE rk = 1) AS p1,
           max(price_value) FILTER (WHERE rk = 2) AS p2,
           max(price_value) FILTER (WHERE rk = 30) AS pn,
           round(CAST(avg(CAST(price_value AS DECIMAL(30,10))) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_price,
           round(CAST(stddev_samp(price_value) AS DECIMAL(38,12)), 2)::DOUBLE AS std_dev
    FROM rows GROUP BY commodity_code
)
SELECT a.commodity_code, coalesce(nullif(d.name, ''), a.commodity_code) AS commodity_name,
       DATE '2026-12-31' AS analysis_date, a.p1 AS latest_price, a.pn AS price_n_days_ago,
       a.avg_price, a.std_dev,
       CASE WHEN a.p2 > 0 THEN round(CAST((a.p1 - a.p2) / a.p2 * 100 AS DECIMAL(38,12)), 2)::DOUBLE END AS daily_return_pct
FROM agg a LEFT JOIN dim d ON d.code = a.commodity_code
