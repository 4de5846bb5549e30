WITH f AS (
    SELECT feature_id, commodity_code, coalesce(return_30d, 0) AS r, coalesce(volatility, 30) AS v
    FROM signal_features
)
SELECT feature_id, commodity_code,
       CASE WHEN isfinite(r) AND isfinite(v) THEN least(greatest(50 + CASE WHEN r > 15 THEN 25 WHEN r > 5 THEN 15 WHEN r > 0 THEN 5 WHEN r < -15 THEN -25
                  WHEN r < -5 THEN -15 ELSE 0 END
             + CASE WHEN v < 20 THEN 5 WHEN v > 50 THEN -10 ELSE 0 END, 0), 100)::DOUBLE END
           AS price_momentum_score
FROM f
