SELECT feature_id, commodity_code,
       least(greatest(50 + CASE WHEN coalesce(is_driving_season, false) THEN 20 ELSE 0 END
                         + CASE WHEN coalesce(is_heating_season, false) THEN 20 ELSE 0 END
                         + CASE WHEN coalesce(month, 1) BETWEEN 9 AND 11 THEN 5 ELSE 0 END, 0), 100)::DOUBLE
           AS seasonal_score
FROM signal_features
