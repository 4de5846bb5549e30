SELECT pipeline_id, name, capacity_bpd, current_flow_bpd,
       CASE WHEN capacity_bpd <> 0 THEN round(CAST(current_flow_bpd / capacity_bpd * 100 AS DECIMAL(38,12)), 1)::DOUBLE END AS utilization_pct
FROM pipelines
