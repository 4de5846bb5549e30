WITH pipes AS (
  SELECT row_number() OVER () AS pipe, coalesce(capacity_bpd, 0) AS capacity, coalesce(current_flow_bpd, 0) AS flow,
         coalesce(status, 'Operational') AS status,
         CASE WHEN json_valid(countries_crossed) AND countries_crossed LIKE '[%'
              THEN from_json(countries_crossed, '["VARCHAR"]') ELSE string_split(countries_crossed, ',') END AS names
  FROM (SELECT DISTINCT * FROM pipelines)
), crossings AS (
  SELECT DISTINCT pipe, capacity, flow, status, trim(name) AS country
  FROM (SELECT *, unnest(names) AS name FROM pipes)
), assets AS (
  SELECT country, 1 AS pipe, 0 AS refinery, capacity,
         CASE WHEN status IN ('Shutdown', 'Force Majeure') THEN capacity
              WHEN status = 'Reduced Flow' THEN capacity - flow ELSE 0 END AS offline
  FROM crossings
  WHERE status IN ('Operational', 'Reduced Flow', 'Shutdown', 'Planned Maintenance', 'Force Majeure')
  UNION ALL
  SELECT trim(country), 0, 1, coalesce(capacity_bpd, 0),
         coalesce(capacity_bpd, 0) * CASE status WHEN 'Shutdown' THEN 1 WHEN 'Maintenance' THEN 0.5 ELSE 0 END
  FROM (SELECT DISTINCT * FROM refineries)
  WHERE coalesce(status, 'Operating') IN ('Operating', 'Maintenance', 'Shutdown', 'Idle')
)
SELECT country, sum(pipe)::BIGINT AS pipes, sum(capacity * pipe) AS pipe_capacity_bpd,
       sum(offline * pipe) AS pipe_offline_bpd, sum(refinery)::BIGINT AS refineries,
       sum(capacity * refinery) AS refinery_capacity_bpd, sum(offline * refinery) AS refinery_offline_bpd,
       sum(offline) / nullif(sum(capacity), 0) * 100 AS offline_pct
FROM assets
WHERE country <> ''
GROUP BY country
