WITH dim AS (
    SELECT code, name, energy_type, unit FROM (
        SELECT trim(code) AS code, name, energy_type, unit, row_number() OVER (
            PARTITION BY trim(code) ORDER BY updated_at DESC, name ASC) AS rn
        FROM energy_commodities)
    WHERE rn = 1
),
b AS (
    SELECT *, production_mbd - consumption_mbd + imports_mbd - exports_mbd AS bal,
           CAST(production_mbd AS DECIMAL(30,10)) - CAST(consumption_mbd AS DECIMAL(30,10))
           + CAST(imports_mbd AS DECIMAL(30,10)) - CAST(exports_mbd AS DECIMAL(30,10)) AS xbal
    FROM supply_demand_balance
)
SELECT x.commodity_code, coalesce(d.name, x.commodity_code) AS commodity_name, x.period, x.date,
       x.production_mbd, x.consumption_mbd, x.imports_mbd, x.exports_mbd, x.bal AS implied_balance_mbd,
       x.inventory_mmbl, x.inventory_change_mmbl,
       CASE WHEN x.consumption_mbd > 0 THEN round(CAST(x.inventory_mmbl / x.consumption_mbd AS DECIMAL(38,12)), 1)::DOUBLE ELSE 0.0 END
           AS inventory_coverage_days,
       CASE WHEN CASE WHEN x.consumption_mbd > 0 THEN x.inventory_mmbl / x.consumption_mbd ELSE 999 END < 20 THEN 'Critical' WHEN CASE WHEN x.consumption_mbd > 0 THEN x.inventory_mmbl / x.consumption_mbd ELSE 999 END < 30 THEN 'Low' WHEN CASE WHEN x.consumption_mbd > 0 THEN x.inventory_mmbl / x.consumption_mbd ELSE 999 END < 50 THEN 'Adequate' ELSE 'Comfortable' END
           AS drawdown_risk,
       x.spare_capacity_mbd, x.utilization_pct,
       CASE WHEN x.bal IS NOT NULL THEN round(CAST(x.xbal - coalesce((
           SELECT avg(y.xbal) FROM b y
           WHERE y.commodity_code = x.commodity_code
             AND y.date BETWEEN x.date - INTERVAL 28 DAY AND x.date - INTERVAL 1 DAY), 0)
           AS DECIMAL(38,10)), 2)::DOUBLE END AS balance_vs_4w_avg_mbd
FROM b x LEFT JOIN dim d ON d.code = x.commodity_code
ORDER BY x.commodity_code, x.date DESC
