WITH f AS (
    SELECT feature_id, commodity_code, coalesce(geopolitical_risk, 50) AS g,
           coalesce(opec_compliance, 80) AS c FROM signal_features
)
SELECT feature_id, commodity_code,
       CASE WHEN isfinite(g) AND isfinite(c) THEN least(greatest(50 + CASE WHEN g > 75 THEN -25 WHEN g > 50 THEN -10 ELSE 0 END
             + CASE WHEN c > 90 THEN 15 WHEN c < 70 THEN -15 ELSE 0 END, 0), 100)::DOUBLE END
           AS geopolitical_score
FROM f
