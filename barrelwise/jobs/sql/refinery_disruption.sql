SELECT refinery_id, name, status,
       coalesce(status IN ('Shutdown', 'Maintenance'), false) AS is_disrupted,
       CASE WHEN status = 'Shutdown' THEN capacity_bpd
            WHEN status = 'Maintenance' THEN capacity_bpd * 0.5 ELSE 0.0 END AS estimated_offline_bpd
FROM refineries
