WITH els AS (
    SELECT payload_id, commodity_code, series_id, frequency, unnest(response.data) AS el,
           generate_subscripts(response.data, 1) AS position
    FROM eia_payloads
    WHERE frequency IN ('weekly', 'monthly') AND response IS NOT NULL AND response.error IS NULL
)
SELECT payload_id, CAST(position AS INTEGER) AS position, commodity_code, series_id, frequency,
       el.period AS period,
       CASE WHEN regexp_full_match(el.period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(el.period AS DATE)
            WHEN regexp_full_match(el.period, '[0-9]{4}-[0-9]{2}') THEN try_cast(el.period || '-01' AS DATE)
       END AS period_date,
       CASE WHEN regexp_full_match(trim(el.value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(el.value) AS DOUBLE)) THEN try_cast(trim(el.value) AS DOUBLE) END AS value
FROM els
