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
gaps AS (
    SELECT commodity_code, price_date,
           date_diff('day', lag(price_date) OVER (PARTITION BY commodity_code ORDER BY price_date),
                     price_date) AS gap
    FROM daily
),
per AS (
    SELECT commodity_code, min(price_date) AS first_date, max(price_date) AS last_date,
           count(*) AS points,
           count(*) FILTER (WHERE isodow(price_date) <= 5) AS weekday_points,
           coalesce(max(gap), 0) AS longest_gap
    FROM gaps GROUP BY commodity_code
),
expected AS (
    SELECT p.commodity_code,
           (SELECT count(*) FROM generate_series(p.first_date, p.last_date, INTERVAL 1 DAY) AS t(d)
            WHERE isodow(d) <= 5) AS expected_weekdays
    FROM per p
)
SELECT p.commodity_code, p.first_date, p.last_date, p.points, e.expected_weekdays,
       e.expected_weekdays - p.weekday_points AS missing_weekdays,
       CAST(p.longest_gap AS INTEGER) AS longest_gap_days
FROM per p JOIN expected e USING (commodity_code)
