SELECT commodity_code, period, date, CASE WHEN consumption_mbd > 0 THEN inventory_mmbl / consumption_mbd ELSE 0.0 END AS inventory_coverage_days,
       CASE WHEN CASE WHEN consumption_mbd > 0 THEN inventory_mmbl / consumption_mbd ELSE 0.0 END < 20 THEN 'Critical' WHEN CASE WHEN consumption_mbd > 0 THEN inventory_mmbl / consumption_mbd ELSE 0.0 END < 30 THEN 'Low' WHEN CASE WHEN consumption_mbd > 0 THEN inventory_mmbl / consumption_mbd ELSE 0.0 END < 50 THEN 'Adequate' ELSE 'Comfortable' END AS drawdown_risk
FROM supply_demand_balance
