SELECT 'Pipeline' AS asset_type, pipeline_id AS asset_id, name AS asset_name, commodity, origin,
       destination, capacity_bpd, current_flow_bpd, status, NULL::VARCHAR AS region,
       NULL::VARCHAR AS country, NULL::VARCHAR AS crude_type, length_miles
FROM pipelines
UNION ALL
SELECT 'Refinery', refinery_id, name, 'Crude Oil', NULL, NULL, capacity_bpd, throughput_bpd, status,
       region, country, crude_type, NULL
FROM refineries
