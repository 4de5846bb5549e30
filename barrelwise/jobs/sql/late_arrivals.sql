WITH rows AS (
    SELECT source, date_diff('day', CAST(price_date AS DATE), CAST(timezone('UTC', ingested_at) AS DATE)) AS lag_days
    FROM price_landing
    WHERE regexp_full_match(price_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(price_date AS DATE) IS NOT NULL
)
SELECT source,
       CASE WHEN lag_days < 0 THEN 'early' WHEN lag_days <= 1 THEN '0-1' WHEN lag_days <= 7 THEN '2-7'
            WHEN lag_days <= 30 THEN '8-30' ELSE '31+' END AS band,
       count(*) AS rows, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM rows GROUP BY ALL
