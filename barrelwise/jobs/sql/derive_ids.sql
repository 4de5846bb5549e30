SELECT 'Pipeline' AS asset_type, name,
       CASE WHEN coalesce(pipeline_id, '') = ''
            THEN regexp_replace('PIPE_' || replace(coalesce(name, ''), ' ', '_'), '^_+|_+$', '', 'g')
            ELSE pipeline_id END AS asset_id,
       coalesce(pipeline_id, '') = '' AS derived
FROM pipelines
UNION ALL
SELECT 'Refinery', name,
       CASE WHEN coalesce(refinery_id, '') = ''
            THEN regexp_replace('REF_' || replace(coalesce(name, ''), ' ', '_') || '_' || coalesce(region, ''),
                                '^_+|_+$', '', 'g')
            ELSE refinery_id END,
       coalesce(refinery_id, '') = ''
FROM refineries
