-- Addresses replying at consecutive TTLs of a flow, per ordered pair.
WITH ok AS (
  SELECT DISTINCT agentId, probeSrcAddr, probeDstAddr, probeProtocol, probeSrcPort,
         probeDstPort, probeTtl, replySrcAddr
  FROM raw_replies
  WHERE octet_length(replySrcAddr) = 16 AND octet_length(replyDstAddr) = 16
    AND octet_length(probeSrcAddr) = 16 AND octet_length(probeDstAddr) = 16
)
SELECT a.replySrcAddr AS near_addr, b.replySrcAddr AS far_addr,
       count(DISTINCT (a.agentId, a.probeSrcAddr, a.probeDstAddr, a.probeProtocol,
                       a.probeSrcPort, a.probeDstPort)) AS n_flows,
       count(DISTINCT a.agentId) AS n_agents
FROM ok a JOIN ok b
  ON a.agentId = b.agentId AND a.probeSrcAddr = b.probeSrcAddr
 AND a.probeDstAddr = b.probeDstAddr AND a.probeProtocol = b.probeProtocol
 AND a.probeSrcPort = b.probeSrcPort AND a.probeDstPort = b.probeDstPort
 AND b.probeTtl = a.probeTtl + 1
WHERE a.replySrcAddr <> b.replySrcAddr
GROUP BY 1, 2
