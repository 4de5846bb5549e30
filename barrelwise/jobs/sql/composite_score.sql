WITH comp AS (
    SELECT feature_id, commodity_code, as_of,
           coalesce(supply_demand_override, CASE WHEN isfinite(u) AND isfinite(d)
               THEN least(greatest(50 + CASE WHEN u > 95 THEN 30 WHEN u > 90 THEN 20 WHEN u > 85 THEN 10 WHEN u < 75 THEN -15 ELSE 0 END
             + CASE WHEN d < 25 THEN 20 WHEN d < 35 THEN 10 WHEN d > 60 THEN -10 ELSE 0 END, 0), 100)::DOUBLE END) AS supply_demand_score,
           coalesce(price_momentum_override, CASE WHEN isfinite(r) AND isfinite(v)
               THEN least(greatest(50 + CASE WHEN r > 15 THEN 25 WHEN r > 5 THEN 15 WHEN r > 0 THEN 5 WHEN r < -15 THEN -25
                  WHEN r < -5 THEN -15 ELSE 0 END
             + CASE WHEN v < 20 THEN 5 WHEN v > 50 THEN -10 ELSE 0 END, 0), 100)::DOUBLE END) AS price_momentum_score,
           coalesce(geopolitical_override, CASE WHEN isfinite(g) AND isfinite(c)
               THEN least(greatest(50 + CASE WHEN g > 75 THEN -25 WHEN g > 50 THEN -10 ELSE 0 END
             + CASE WHEN c > 90 THEN 15 WHEN c < 70 THEN -15 ELSE 0 END, 0), 100)::DOUBLE END) AS geopolitical_score,
           coalesce(seasonal_override, least(greatest(50
               + CASE WHEN coalesce(is_driving_season, false) THEN 20 ELSE 0 END
               + CASE WHEN coalesce(is_heating_season, false) THEN 20 ELSE 0 END
               + CASE WHEN coalesce(month, 1) BETWEEN 9 AND 11 THEN 5 ELSE 0 END, 0), 100)::DOUBLE)
               AS seasonal_score
    FROM (SELECT *, coalesce(utilization_pct, 100) AS u, coalesce(inventory_days, 40) AS d,
                 coalesce(return_30d, 0) AS r, coalesce(volatility, 30) AS v,
                 coalesce(geopolitical_risk, 50) AS g, coalesce(opec_compliance, 80) AS c
          FROM signal_features)
),
sig AS (
    SELECT *, round(CAST(0.30 * CAST(supply_demand_score AS DECIMAL(38,12))
                         + 0.25 * CAST(price_momentum_score AS DECIMAL(38,12))
                         + 0.25 * CAST(geopolitical_score AS DECIMAL(38,12))
                         + 0.20 * CAST(seasonal_score AS DECIMAL(38,12)) AS DECIMAL(38,12)), 2)::DOUBLE
              AS composite_score
    FROM comp
),
rated AS (
    SELECT *, CASE WHEN composite_score IS NULL THEN NULL
                   WHEN composite_score >= 80 THEN 'Strong Buy' WHEN composite_score >= 65 THEN 'Buy'
                   WHEN composite_score >= 35 THEN 'Hold' WHEN composite_score >= 20 THEN 'Sell'
                   ELSE 'Strong Sell' END AS signal_rating
    FROM sig
)
SELECT feature_id, commodity_code, composite_score FROM rated
