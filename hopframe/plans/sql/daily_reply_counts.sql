-- Per UTC day and agent: replies, distinct probe destinations, receive-time range.
WITH n AS (
  SELECT DATE '1970-01-01' + CAST((timeReceivedNs - (((timeReceivedNs % 86400000000000) + 86400000000000) % 86400000000000)) // 86400000000000 AS INTEGER) AS date,
         agentId AS agent_id, probeDstAddr, timeReceivedNs
  FROM raw_replies
)
SELECT date, agent_id, count(*) AS n_replies, count(DISTINCT probeDstAddr) AS n_destinations,
       min(timeReceivedNs) AS min_time_received_ns, max(timeReceivedNs) AS max_time_received_ns
FROM n GROUP BY date, agent_id
