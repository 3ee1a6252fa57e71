-- Each flow's hops: per TTL and replying address the smallest rtt and the reply count.
WITH ok AS (
  SELECT * FROM raw_replies
  WHERE octet_length(replySrcAddr) = 16 AND octet_length(replyDstAddr) = 16
    AND octet_length(probeSrcAddr) = 16 AND octet_length(probeDstAddr) = 16
), hops AS (
  SELECT agentId, probeSrcAddr, probeDstAddr, probeProtocol, probeSrcPort, probeDstPort,
         probeTtl, replySrcAddr, min(rtt) AS rtt_min, count(*) AS n,
         bool_or(replySrcAddr = probeDstAddr) AS reached
  FROM ok GROUP BY ALL
)
SELECT agentId AS agent_id, probeSrcAddr AS probe_src_addr, probeDstAddr AS probe_dst_addr,
       probeProtocol AS probe_protocol, probeSrcPort AS probe_src_port,
       probeDstPort AS probe_dst_port,
       list({'ttl': probeTtl, 'addr': replySrcAddr, 'rtt_min': rtt_min, 'n': n}
            ORDER BY probeTtl, replySrcAddr) AS hops,
       bool_or(reached) AS reached, max(probeTtl) AS max_ttl
FROM hops GROUP BY ALL
