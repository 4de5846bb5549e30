SELECT payload_id, 'WTI' AS commodity_code, response.data[1].period AS period,
       CASE WHEN regexp_full_match(response.data[1].period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(response.data[1].period AS DATE) END AS date,
       CASE WHEN regexp_full_match(trim(response.data[1].value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(response.data[1].value) AS DOUBLE)) THEN try_cast(trim(response.data[1].value) AS DOUBLE) END AS production_mbd,
       0.0::DOUBLE AS consumption_mbd, 0.0::DOUBLE AS imports_mbd, 0.0::DOUBLE AS exports_mbd,
       0.0::DOUBLE AS inventory_mmbl, 0.0::DOUBLE AS inventory_change_mmbl,
       0.0::DOUBLE AS spare_capacity_mbd, 0.0::DOUBLE AS utilization_pct
FROM eia_payloads
WHERE frequency = 'weekly' AND response IS NOT NULL AND response.error IS NULL
  AND len(response.data) >= 1
