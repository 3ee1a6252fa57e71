-- Batch outcomes against per-packet outcomes, exact repeats counted once.
WITH b AS (
  SELECT agent_id, topic, "partition", "offset", sum(sent) AS batch_sent
  FROM (SELECT DISTINCT * FROM batch_outcomes) GROUP BY ALL
), s AS (
  SELECT agent_id, topic, "partition", "offset", count(*) FILTER (WHERE sent) AS packet_sent,
         count(*) AS packet_rows
  FROM (SELECT DISTINCT * FROM send_outcomes) GROUP BY ALL
)
SELECT b.agent_id, b.topic, b."partition", b."offset", CAST(batch_sent AS BIGINT) AS batch_sent,
       packet_sent, packet_rows, batch_sent = packet_sent AS agrees
FROM b JOIN s USING (agent_id, topic, "partition", "offset")
