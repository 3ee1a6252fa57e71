WITH daily AS (
  SELECT agentId AS agent_id, probeSrcAddr AS probe_src_addr, probeDstAddr AS probe_dst_addr,
         probeProtocol AS probe_protocol, probeSrcPort AS probe_src_port,
         probeDstPort AS probe_dst_port, probeTtl AS probe_ttl,
         CAST(make_timestamp(timeReceivedNs // 1000) AS DATE) AS date, min(rtt) AS rtt_min
  FROM traced_replies
  WHERE timeReceivedNs >= 0 AND octet_length(replySrcAddr) = 16 AND octet_length(replyDstAddr) = 16
    AND octet_length(probeSrcAddr) = 16 AND octet_length(probeDstAddr) = 16
  GROUP BY ALL
), compared AS (
  SELECT *, lag(date) OVER hop AS previous_date, lag(rtt_min) OVER hop AS previous_rtt_min
  FROM daily
  WINDOW hop AS (PARTITION BY agent_id, probe_src_addr, probe_dst_addr, probe_protocol,
                 probe_src_port, probe_dst_port, probe_ttl ORDER BY date)
)
SELECT agent_id, probe_src_addr, probe_dst_addr, probe_protocol, probe_src_port, probe_dst_port,
       probe_ttl, date, previous_date, rtt_min, previous_rtt_min,
       rtt_min - previous_rtt_min AS rtt_change
FROM compared WHERE abs(rtt_min - previous_rtt_min) > 100
