WITH r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY commodity_code ORDER BY date DESC,
            production_mbd DESC NULLS LAST, consumption_mbd DESC NULLS LAST, imports_mbd DESC NULLS LAST,
            exports_mbd DESC NULLS LAST, inventory_mmbl DESC NULLS LAST,
            inventory_change_mmbl DESC NULLS LAST, spare_capacity_mbd DESC NULLS LAST,
            utilization_pct DESC NULLS LAST) AS rk
        FROM (SELECT DISTINCT * FROM supply_demand_balance WHERE commodity_code IN ('WTI', 'BRENT')))
    WHERE rk <= 52
)
SELECT commodity_code, period, date, production_mbd, consumption_mbd, imports_mbd, exports_mbd,
       inventory_mmbl, inventory_change_mmbl, spare_capacity_mbd, utilization_pct,
       production_mbd - consumption_mbd + imports_mbd - exports_mbd AS implied_balance_mbd, CASE WHEN consumption_mbd > 0 THEN inventory_mmbl / consumption_mbd ELSE 0.0 END AS inventory_coverage_days,
       CASE WHEN CASE WHEN consumption_mbd > 0 THEN inventory_mmbl / consumption_mbd ELSE 0.0 END < 20 THEN 'Critical' WHEN CASE WHEN consumption_mbd > 0 THEN inventory_mmbl / consumption_mbd ELSE 0.0 END < 30 THEN 'Low' WHEN CASE WHEN consumption_mbd > 0 THEN inventory_mmbl / consumption_mbd ELSE 0.0 END < 50 THEN 'Adequate' ELSE 'Comfortable' END AS drawdown_risk, TIMESTAMPTZ '2026-12-31 00:00:00+00' AS computed_at
FROM r
