SELECT p.commodity_code, count(*) AS rows, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       bool_or(trim(p.commodity_code) IN (SELECT code FROM energy_commodities)) AS trimmed_match,
       bool_or(upper(trim(p.commodity_code)) IN (SELECT code FROM energy_commodities)) AS upper_match
FROM price_landing p
WHERE p.commodity_code NOT IN (SELECT code FROM energy_commodities)
GROUP BY p.commodity_code
