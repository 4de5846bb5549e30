WITH f AS (
    SELECT trim(commodity_code) AS commodity_code, period, date,
           coalesce(production_mbd, 0.0) AS production_mbd, coalesce(consumption_mbd, 0.0) AS consumption_mbd,
           coalesce(imports_mbd, 0.0) AS imports_mbd, coalesce(exports_mbd, 0.0) AS exports_mbd,
           coalesce(inventory_mmbl, 0.0) AS inventory_mmbl,
           coalesce(inventory_change_mmbl, 0.0) AS inventory_change_mmbl,
           coalesce(spare_capacity_mbd, 0.0) AS spare_capacity_mbd,
           coalesce(utilization_pct, 0.0) AS utilization_pct
    FROM supply_demand_balance
),
g AS (SELECT DISTINCT * FROM f),
ok AS (SELECT commodity_code, date FROM g GROUP BY commodity_code, date HAVING count(*) = 1)
SELECT regexp_replace('SD_' || g.commodity_code || '_' || g.period || '_' || strftime(g.date, '%Y-%m-%d'),
                      '^_+|_+$', '', 'g') AS balance_id, g.*
FROM g JOIN ok USING (commodity_code, date)
