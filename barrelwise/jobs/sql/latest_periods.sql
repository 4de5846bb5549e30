SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY commodity_code ORDER BY date DESC,
        production_mbd DESC NULLS LAST, consumption_mbd DESC NULLS LAST, imports_mbd DESC NULLS LAST,
        exports_mbd DESC NULLS LAST, inventory_mmbl DESC NULLS LAST,
        inventory_change_mmbl DESC NULLS LAST, spare_capacity_mbd DESC NULLS LAST,
        utilization_pct DESC NULLS LAST) AS INTEGER) AS rank_in_code
    FROM (SELECT DISTINCT * FROM supply_demand_balance))
WHERE rank_in_code <= 52
