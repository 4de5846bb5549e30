WITH filled AS (
    SELECT *, coalesce(signal_rating, 'Hold') AS rating,
           coalesce(supply_demand_score, 50) AS sd, coalesce(price_momentum_score, 50) AS pm,
           coalesce(geopolitical_score, 50) AS geo, coalesce(seasonal_score, 50) AS seas,
           coalesce(composite_score, 50) AS comp, coalesce(confidence_score, 0.5) AS conf
    FROM signal_candidates WHERE status = 'analyzed'
)
SELECT commodity_code || '_' || strftime(timezone('UTC', generated_at), '%Y%m%d_%H%M%S') AS signal_id,
       commodity_code, generated_at, sd AS supply_demand_score, pm AS price_momentum_score,
       geo AS geopolitical_score, seas AS seasonal_score, comp AS composite_score,
       rating AS signal_rating, coalesce(substring(ai_analysis, 1, 4000), '') AS ai_analysis,
       conf AS confidence_score, coalesce(to_json(data_sources)::VARCHAR, '[]') AS data_sources
FROM filled
WHERE commodity_code IN ('WTI', 'BRENT', 'HH', 'RBOB', 'HO')
  AND rating IN ('Strong Buy', 'Buy', 'Hold', 'Sell', 'Strong Sell')
  AND isfinite(sd) AND sd BETWEEN -1000 AND 1000 AND isfinite(pm) AND pm BETWEEN -1000 AND 1000
  AND isfinite(geo) AND geo BETWEEN -1000 AND 1000 AND isfinite(seas) AND seas BETWEEN -1000 AND 1000
  AND isfinite(comp) AND comp BETWEEN -1000 AND 1000 AND isfinite(conf) AND conf BETWEEN 0 AND 1
