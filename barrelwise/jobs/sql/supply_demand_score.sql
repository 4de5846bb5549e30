WITH f AS (
    SELECT feature_id, commodity_code, coalesce(utilization_pct, 100) AS u,
           coalesce(inventory_days, 40) AS d FROM signal_features
)
SELECT feature_id, commodity_code,
       CASE WHEN isfinite(u) AND isfinite(d) THEN least(greatest(50 + CASE WHEN u > 95 THEN 30 WHEN u > 90 THEN 20 WHEN u > 85 THEN 10 WHEN u < 75 THEN -15 ELSE 0 END
             + CASE WHEN d < 25 THEN 20 WHEN d < 35 THEN 10 WHEN d > 60 THEN -10 ELSE 0 END, 0), 100)::DOUBLE END
           AS supply_demand_score
FROM f
