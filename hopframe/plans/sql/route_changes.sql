WITH seen AS (
  SELECT DISTINCT agentId AS agent_id, probeSrcAddr AS probe_src_addr,
         probeDstAddr AS probe_dst_addr, probeProtocol AS probe_protocol,
         probeSrcPort AS probe_src_port, probeDstPort AS probe_dst_port, probeTtl AS probe_ttl,
         CAST(make_timestamp(timeReceivedNs // 1000) AS DATE) AS date, replySrcAddr AS addr
  FROM traced_replies
  WHERE timeReceivedNs >= 0 AND octet_length(replySrcAddr) = 16 AND octet_length(replyDstAddr) = 16
    AND octet_length(probeSrcAddr) = 16 AND octet_length(probeDstAddr) = 16
), daily AS (
  SELECT * EXCLUDE (addr), list(addr ORDER BY addr) AS addrs FROM seen GROUP BY ALL
), compared AS (
  SELECT *, lag(date) OVER hop AS previous_date, lag(addrs) OVER hop AS previous_addrs
  FROM daily
  WINDOW hop AS (PARTITION BY agent_id, probe_src_addr, probe_dst_addr, probe_protocol,
                 probe_src_port, probe_dst_port, probe_ttl ORDER BY date)
)
SELECT agent_id, probe_src_addr, probe_dst_addr, probe_protocol, probe_src_port, probe_dst_port,
       probe_ttl, date, previous_date,
       list_filter(addrs, lambda a: NOT list_contains(previous_addrs, a)) AS added_addrs,
       list_filter(previous_addrs, lambda a: NOT list_contains(addrs, a)) AS removed_addrs
FROM compared WHERE addrs <> previous_addrs
