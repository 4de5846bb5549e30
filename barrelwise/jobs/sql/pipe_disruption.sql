SELECT pipeline_id, name, status,
       coalesce(status IN ('Shutdown', 'Reduced Flow', 'Force Majeure'), false) AS is_disrupted,
       CASE WHEN status IN ('Shutdown', 'Force Majeure') THEN capacity_bpd
            WHEN status = 'Reduced Flow' THEN capacity_bpd - current_flow_bpd ELSE 0.0 END
           AS estimated_offline_bpd
FROM pipelines
