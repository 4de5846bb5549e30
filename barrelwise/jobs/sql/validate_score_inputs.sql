WITH r AS (
    SELECT feature_id, commodity_code,
           CASE WHEN commodity_code NOT IN ('WTI', 'BRENT', 'HH', 'RBOB', 'HO') THEN 'commodity_code: bad code'
                WHEN utilization_pct IS NULL THEN 'utilization_pct: not numeric'
                WHEN NOT isfinite(utilization_pct) THEN 'utilization_pct: not finite'
                WHEN utilization_pct NOT BETWEEN 0 AND 100 THEN 'utilization_pct: out of range'
                WHEN inventory_days IS NULL THEN 'inventory_days: not numeric'
                WHEN NOT isfinite(inventory_days) THEN 'inventory_days: not finite'
                WHEN inventory_days NOT BETWEEN 0 AND 365 THEN 'inventory_days: out of range'
           END AS reject_reason
    FROM signal_features
)
SELECT feature_id, commodity_code, reject_reason IS NULL AS accepted, reject_reason FROM r
