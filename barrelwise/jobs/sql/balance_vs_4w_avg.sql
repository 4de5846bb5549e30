WITH b AS (
    SELECT *, production_mbd - consumption_mbd + imports_mbd - exports_mbd AS bal,
           CAST(production_mbd AS DECIMAL(30,10)) - CAST(consumption_mbd AS DECIMAL(30,10))
           + CAST(imports_mbd AS DECIMAL(30,10)) - CAST(exports_mbd AS DECIMAL(30,10)) AS xbal
    FROM supply_demand_balance
)
SELECT x.commodity_code, x.period, x.date, x.bal AS implied_balance_mbd,
       CASE WHEN x.bal IS NOT NULL THEN round(CAST(x.xbal - coalesce((
           SELECT avg(y.xbal) FROM b y
           WHERE y.commodity_code = x.commodity_code
             AND y.date BETWEEN x.date - INTERVAL 28 DAY AND x.date - INTERVAL 1 DAY), 0)
           AS DECIMAL(38,10)), 2)::DOUBLE END AS balance_vs_4w_avg_mbd
FROM b x
