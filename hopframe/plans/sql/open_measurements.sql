-- Tracked measurements whose last progress row is not complete: rows since the last
-- completed run, packets sent so far and the last offset. Progress is that of
-- track_measurements; rows at one position are ordered by (sent_probes, is_complete).
WITH progress AS (
  WITH r AS (
  SELECT DISTINCT agent_id, instance_id, measurement_id, topic, "partition", "offset", sent,
         end_of_measurement
  FROM batch_outcomes WHERE measurement_id IS NOT NULL
), runs AS (
  SELECT *,
    sum(CASE WHEN end_of_measurement THEN 1 ELSE 0 END) OVER (
      PARTITION BY agent_id, instance_id, measurement_id ORDER BY topic, "partition", "offset"
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    - sum(CASE WHEN end_of_measurement THEN 1 ELSE 0 END) OVER (
      PARTITION BY agent_id, instance_id, measurement_id, topic, "partition", "offset") AS run
  FROM r
)
SELECT agent_id, instance_id, measurement_id, topic, "partition", "offset",
       CAST(sum(sent) OVER (PARTITION BY agent_id, instance_id, measurement_id, run
                            ORDER BY topic, "partition", "offset"
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            - sum(sent) OVER (PARTITION BY agent_id, instance_id, measurement_id, run, topic,
                              "partition", "offset") + sent AS BIGINT) AS sent_probes,
       end_of_measurement AS is_complete
FROM runs
), last AS (
  SELECT agent_id, instance_id, measurement_id,
         arg_max(struct_pack(topic := topic, "partition" := "partition", "offset" := "offset",
                             sent_probes := sent_probes, is_complete := is_complete),
                 (topic, "partition", "offset", sent_probes, is_complete)) AS l,
         max((topic, "partition", "offset")) FILTER (WHERE is_complete) AS done
  FROM progress GROUP BY ALL
)
SELECT p.agent_id, p.instance_id, p.measurement_id, count(*) AS n_messages,
       any_value(l.l.sent_probes) AS sent_probes, any_value(l.l."offset") AS last_offset
FROM progress p JOIN last l USING (agent_id, instance_id, measurement_id)
WHERE NOT l.l.is_complete AND (l.done IS NULL OR (p.topic, p."partition", p."offset") > l.done)
GROUP BY p.agent_id, p.instance_id, p.measurement_id
