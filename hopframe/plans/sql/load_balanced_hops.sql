WITH seen AS (
  SELECT DISTINCT agentId AS agent_id, probeSrcAddr AS probe_src_addr,
         probeDstAddr AS probe_dst_addr, probeProtocol AS probe_protocol,
         probeDstPort AS probe_dst_port, probeTtl AS probe_ttl,
         CAST(make_timestamp(timeReceivedNs // 1000) AS DATE) AS date,
         probeSrcPort AS port, replySrcAddr AS addr
  FROM traced_replies
  WHERE timeReceivedNs >= 0 AND octet_length(replySrcAddr) = 16 AND octet_length(replyDstAddr) = 16
    AND octet_length(probeSrcAddr) = 16 AND octet_length(probeDstAddr) = 16
), flows AS (
  SELECT * EXCLUDE (addr), count(*) AS n_addrs FROM seen GROUP BY ALL
), ports AS (
  SELECT * EXCLUDE (port, n_addrs), count(*) AS n_flows, max(n_addrs) AS most_addrs
  FROM flows GROUP BY ALL
), hops AS (
  SELECT * EXCLUDE (port, addr), list(DISTINCT addr ORDER BY addr) AS addrs
  FROM seen GROUP BY ALL
)
SELECT agent_id, probe_src_addr, probe_dst_addr, probe_protocol, probe_dst_port, probe_ttl, date,
       addrs, n_flows, CASE WHEN most_addrs > 1 THEN 'per_packet' ELSE 'per_flow' END AS balancing
FROM hops JOIN ports USING (agent_id, probe_src_addr, probe_dst_addr, probe_protocol,
                            probe_dst_port, probe_ttl, date)
WHERE len(addrs) > 1
