SELECT refinery_id, name, capacity_bpd, utilization_pct,
       capacity_bpd * utilization_pct / 100 AS throughput_bpd,
       capacity_bpd - capacity_bpd * utilization_pct / 100 AS offline_bpd
FROM refineries
