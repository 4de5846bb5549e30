SELECT commodity_code, period, date, production_mbd - consumption_mbd + imports_mbd - exports_mbd AS implied_balance_mbd
FROM supply_demand_balance
