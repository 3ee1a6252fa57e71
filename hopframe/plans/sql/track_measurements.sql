-- Running packets sent per measurement, restarting after each end flag; rows at the same
-- position see the earlier positions plus themselves.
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
