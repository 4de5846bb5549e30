SELECT refinery_id, name, region, country, capacity_bpd, utilization_pct, status, crude_type,
       round(CAST(capacity_bpd * utilization_pct / 100 AS DECIMAL(38,12)), 0)::DOUBLE AS throughput_bpd,
       capacity_bpd - round(CAST(capacity_bpd * utilization_pct / 100 AS DECIMAL(38,12)), 0)::DOUBLE AS offline_bpd,
       coalesce(status IN ('Shutdown', 'Maintenance'), false) AS is_disrupted,
       CASE WHEN status = 'Shutdown' THEN capacity_bpd
            WHEN status = 'Maintenance' THEN capacity_bpd * 0.5 ELSE 0.0 END AS estimated_offline_bpd,
       TIMESTAMPTZ '2026-12-31 00:00:00+00' AS computed_at
FROM refineries
ORDER BY estimated_offline_bpd DESC NULLS LAST, refinery_id
