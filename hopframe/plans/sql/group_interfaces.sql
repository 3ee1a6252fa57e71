-- Per agent and interface: instance ids in position order and the first one's check.
WITH d AS (SELECT DISTINCT * FROM instances)
SELECT agent_id, interface,
       list(coalesce(instance_id, 0) ORDER BY position) AS instance_ids,
       arg_min(coalesce(integrity_check, false), position) AS integrity_check
FROM (
  SELECT agent_id, position, instance_id, integrity_check, interface FROM d
  UNION ALL
  SELECT 'vp-spare-12', 0, 0, false, NULL
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE agent_id = 'vp-spare-12')
)
GROUP BY agent_id, interface
