WITH dimx AS (
    SELECT code, name FROM (
        SELECT code, name, row_number() OVER (PARTITION BY code ORDER BY updated_at DESC, name ASC) AS rn
        FROM energy_commodities) WHERE rn = 1
),
els AS (
    SELECT payload_id, commodity_code, fetched_at, unnest(response.data) AS el,
           generate_subscripts(response.data, 1) AS position
    FROM eia_payloads
    WHERE frequency = 'daily' AND response IS NOT NULL AND response.error IS NULL
)
SELECT e.payload_id, CAST(e.position AS INTEGER) AS position, e.commodity_code,
       coalesce(d.name, '') AS commodity_name, e.el.period AS price_date,
       CASE WHEN regexp_full_match(trim(e.el.value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(e.el.value) AS DOUBLE)) THEN try_cast(trim(e.el.value) AS DOUBLE) END AS price_value, 'EIA' AS source, e.fetched_at AS ingested_at
FROM els e LEFT JOIN dimx d ON d.code = e.commodity_code
WHERE CASE WHEN regexp_full_match(trim(e.el.value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(e.el.value) AS DOUBLE)) THEN try_cast(trim(e.el.value) AS DOUBLE) END IS NOT NULL
