WITH d AS (SELECT DISTINCT * FROM refineries),
f AS (
    SELECT coalesce(refinery_id, '') AS refinery_id, coalesce(name, '') AS name,
           coalesce(region, '') AS region, coalesce(country, '') AS country,
           coalesce(capacity_bpd, 0.0) AS capacity_bpd, coalesce(utilization_pct, 0.0) AS utilization_pct,
           coalesce(status, 'Operating') AS status, coalesce(crude_type, '') AS crude_type
    FROM d
)
SELECT CASE WHEN refinery_id = ''
            THEN regexp_replace('REF_' || replace(name, ' ', '_') || '_' || region, '^_+|_+$', '', 'g')
            ELSE refinery_id END AS refinery_id,
       name, region, country, capacity_bpd, utilization_pct, status, crude_type,
       capacity_bpd * utilization_pct / 100 AS throughput_bpd
FROM f WHERE status IN ('Operating', 'Maintenance', 'Shutdown', 'Idle')
