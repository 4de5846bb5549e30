WITH filled AS (
    SELECT candidate_id, generated_at, commodity_code, coalesce(signal_rating, 'Hold') AS signal_rating,
           coalesce(supply_demand_score, 50) AS supply_demand_score,
           coalesce(price_momentum_score, 50) AS price_momentum_score,
           coalesce(geopolitical_score, 50) AS geopolitical_score,
           coalesce(seasonal_score, 50) AS seasonal_score,
           coalesce(composite_score, 50) AS composite_score,
           coalesce(confidence_score, 0.5) AS confidence_score
    FROM signal_candidates WHERE status = 'analyzed'
),
checked AS (
    SELECT *, CASE WHEN commodity_code NOT IN ('WTI', 'BRENT', 'HH', 'RBOB', 'HO') THEN 'bad code'
                WHEN signal_rating NOT IN ('Strong Buy', 'Buy', 'Hold', 'Sell', 'Strong Sell') THEN 'bad rating'
                WHEN NOT isfinite(supply_demand_score) THEN 'supply_demand_score: not finite'
                WHEN supply_demand_score NOT BETWEEN -1000 AND 1000 THEN 'supply_demand_score: out of range'
                WHEN NOT isfinite(price_momentum_score) THEN 'price_momentum_score: not finite'
                WHEN price_momentum_score NOT BETWEEN -1000 AND 1000 THEN 'price_momentum_score: out of range'
                WHEN NOT isfinite(geopolitical_score) THEN 'geopolitical_score: not finite'
                WHEN geopolitical_score NOT BETWEEN -1000 AND 1000 THEN 'geopolitical_score: out of range'
                WHEN NOT isfinite(seasonal_score) THEN 'seasonal_score: not finite'
                WHEN seasonal_score NOT BETWEEN -1000 AND 1000 THEN 'seasonal_score: out of range'
                WHEN NOT isfinite(composite_score) THEN 'composite_score: not finite'
                WHEN composite_score NOT BETWEEN -1000 AND 1000 THEN 'composite_score: out of range'
                WHEN NOT isfinite(confidence_score) THEN 'confidence_score: not finite'
                WHEN confidence_score NOT BETWEEN 0 AND 1 THEN 'confidence_score: out of range' END AS reject_reason FROM filled
),
ranked AS (
    SELECT *, list_position(['Strong Sell', 'Sell', 'Hold', 'Buy', 'Strong Buy'], signal_rating) AS standing
    FROM checked WHERE reject_reason IS NULL
),
followed AS (
    SELECT *, lag(generated_at) OVER w AS previous_generated_at, lag(signal_rating) OVER w AS previous_rating,
           lag(composite_score) OVER w AS previous_score, lag(standing) OVER w AS previous_standing
    FROM ranked WINDOW w AS (PARTITION BY commodity_code ORDER BY generated_at, candidate_id)
)
SELECT candidate_id, commodity_code, generated_at, signal_rating, composite_score, previous_generated_at,
       previous_rating, previous_score, CASE WHEN standing > previous_standing THEN 'up' ELSE 'down' END AS direction
FROM followed WHERE standing <> previous_standing
