SELECT pipeline_id, name, commodity, origin, destination, capacity_bpd, current_flow_bpd, status,
       length_miles, countries_crossed,
       CASE WHEN capacity_bpd <> 0 THEN round(CAST(current_flow_bpd / capacity_bpd * 100 AS DECIMAL(38,12)), 1)::DOUBLE END AS utilization_pct,
       coalesce(status IN ('Shutdown', 'Reduced Flow', 'Force Majeure'), false) AS is_disrupted,
       CASE WHEN status IN ('Shutdown', 'Force Majeure') THEN capacity_bpd
            WHEN status = 'Reduced Flow' THEN capacity_bpd - current_flow_bpd ELSE 0.0 END
           AS estimated_offline_bpd,
       TIMESTAMPTZ '2026-12-31 00:00:00+00' AS computed_at
FROM pipelines WHERE commodity = 'Crude Oil'
ORDER BY is_disrupted DESC, utilization_pct DESC NULLS LAST, pipeline_id
