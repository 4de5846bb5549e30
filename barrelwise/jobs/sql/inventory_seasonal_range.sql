WITH weeks AS (
  SELECT commodity_code, date, max(inventory_mmbl) AS inventory_mmbl, isoyear(date) AS year,
         least(weekofyear(date), 52) AS week
  FROM supply_demand_balance
  WHERE isfinite(inventory_mmbl)
  GROUP BY commodity_code, date
), ranges AS (
  SELECT w.commodity_code, w.date, any_value(w.inventory_mmbl) AS inventory_mmbl, count(DISTINCT p.year) AS years,
         min(p.inventory_mmbl) AS low_mmbl, max(p.inventory_mmbl) AS high_mmbl, avg(p.inventory_mmbl) AS mean_mmbl
  FROM weeks w LEFT JOIN weeks p
    ON p.commodity_code = w.commodity_code AND p.week = w.week AND p.year BETWEEN w.year - 5 AND w.year - 1
  GROUP BY w.commodity_code, w.date
)
SELECT *, (inventory_mmbl - mean_mmbl) / nullif(mean_mmbl, 0) * 100 AS difference_pct,
       CASE WHEN years = 0 THEN NULL WHEN inventory_mmbl < low_mmbl THEN 'below'
            WHEN inventory_mmbl > high_mmbl THEN 'above' ELSE 'within' END AS position
FROM ranges
