SELECT commodity_code, period, date, CASE WHEN consumption_mbd > 0 THEN inventory_mmbl / consumption_mbd ELSE 0.0 END AS inventory_coverage_days
FROM supply_demand_balance
