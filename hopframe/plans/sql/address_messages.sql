-- (message, agent) pairs: some header key equals an agent id of the instance table exactly.
WITH k AS (
  SELECT topic, "partition", "offset", unnest(list_transform(headers, lambda h: h.key)) AS agent_id
  FROM probe_messages WHERE topic IN ('probes', 'probes-secondary')
)
SELECT DISTINCT topic, "partition", "offset", agent_id
FROM k WHERE agent_id IN (SELECT agent_id FROM instances)
