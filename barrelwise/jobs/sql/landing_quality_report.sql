WITH rows AS (
    SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date FROM price_landing
)
SELECT source, ingest_date, count(*) AS total_rows,
       count(*) FILTER (WHERE price_value IS NULL) AS null_value_rows,
       count(*) FILTER (WHERE price_value IS NOT NULL AND NOT isfinite(price_value)) AS nonfinite_value_rows,
       count(*) FILTER (WHERE price_value = 0) AS zero_value_rows,
       count(*) FILTER (WHERE price_value < 0) AS negative_value_rows,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(price_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                           AND try_cast(price_date AS DATE) IS NOT NULL, false))
           AS bad_date_rows,
       count(*) FILTER (WHERE commodity_code <> trim(commodity_code)) AS untrimmed_code_rows,
       count(*) - count(DISTINCT (commodity_code, commodity_name, price_date, price_value, source,
                                  ingested_at)) AS repeated_rows
FROM rows GROUP BY source, ingest_date
