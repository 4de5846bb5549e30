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
moved AS (
    SELECT commodity_code, price_date, price_value, lag(price_value) OVER w AS previous_price,
           CASE WHEN lag(price_value) OVER w > 0
                THEN (price_value - lag(price_value) OVER w) / lag(price_value) OVER w * 100 END AS return_pct
    FROM daily WINDOW w AS (PARTITION BY commodity_code ORDER BY price_date)
),
judged AS (
    SELECT *, median(abs(return_pct)) OVER before AS usual_move_pct, count(return_pct) OVER before AS returns
    FROM moved
    WINDOW before AS (PARTITION BY commodity_code ORDER BY price_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT commodity_code, price_date, price_value, previous_price, return_pct, usual_move_pct
FROM judged WHERE returns >= 10 AND abs(return_pct) > 5 * usual_move_pct + 0.000001
