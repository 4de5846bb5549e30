SELECT 'Pipeline' AS asset_type, pipeline_id AS asset_id, name AS asset_name, commodity, origin,
       destination, capacity_bpd, current_flow_bpd,
       CASE WHEN capacity_bpd <> 0 THEN round(CAST(current_flow_bpd / capacity_bpd * 100 AS DECIMAL(38,12)), 1)::DOUBLE END AS utilization_pct,
       status, coalesce(status IN ('Shutdown', 'Reduced Flow', 'Force Majeure'), false) AS is_disrupted,
       CASE WHEN status IN ('Shutdown', 'Force Majeure') THEN capacity_bpd
            WHEN status = 'Reduced Flow' THEN capacity_bpd - current_flow_bpd ELSE 0.0 END
           AS estimated_offline_bpd,
       NULL::VARCHAR AS region, NULL::VARCHAR AS country, NULL::VARCHAR AS crude_type, length_miles,
       NULL::DOUBLE AS capacity_offline_bpd
FROM pipelines
UNION ALL
SELECT 'Refinery', refinery_id, name, 'Crude Oil', NULL, NULL, capacity_bpd, throughput_bpd,
       utilization_pct, status, coalesce(status IN ('Shutdown', 'Maintenance'), false),
       CASE WHEN status = 'Shutdown' THEN capacity_bpd
            WHEN status = 'Maintenance' THEN capacity_bpd * 0.5 ELSE 0.0 END,
       region, country, crude_type, NULL, capacity_bpd - capacity_bpd * utilization_pct / 100
FROM refineries
ORDER BY is_disrupted DESC, estimated_offline_bpd DESC NULLS LAST, asset_type, asset_id
