WITH replies AS (
  SELECT agentId AS agent_id, probeSrcAddr AS probe_src_addr, probeDstAddr AS probe_dst_addr,
         probeProtocol AS probe_protocol, probeSrcPort AS probe_src_port,
         probeDstPort AS probe_dst_port, CAST(make_timestamp(timeReceivedNs // 1000) AS DATE) AS date,
         probeTtl AS ttl, replySrcAddr AS addr, len(replyMplsLabel) AS labels
  FROM traced_replies
  WHERE timeReceivedNs >= 0 AND octet_length(replySrcAddr) = 16 AND octet_length(replyDstAddr) = 16
    AND octet_length(probeSrcAddr) = 16 AND octet_length(probeDstAddr) = 16
), labelled AS (
  SELECT * EXCLUDE (addr, labels), max(labels) AS labels FROM replies WHERE labels > 0 GROUP BY ALL
), stretches AS (
  SELECT *, ttl - row_number() OVER (
    PARTITION BY agent_id, probe_src_addr, probe_dst_addr, probe_protocol, probe_src_port,
                 probe_dst_port, date ORDER BY ttl) AS stretch
  FROM labelled
), tunnels AS (
  SELECT * EXCLUDE (ttl, labels, stretch), min(ttl) AS first_ttl, max(ttl) AS last_ttl,
         max(labels) AS max_labels
  FROM stretches GROUP BY agent_id, probe_src_addr, probe_dst_addr, probe_protocol, probe_src_port,
                          probe_dst_port, date, stretch
)
SELECT agent_id, probe_src_addr, probe_dst_addr, probe_protocol, probe_src_port, probe_dst_port, date,
       first_ttl, last_ttl,
       coalesce(list(DISTINCT addr ORDER BY addr) FILTER (WHERE ttl = first_ttl - 1), []) AS entry_addrs,
       list(DISTINCT addr ORDER BY addr) FILTER (WHERE ttl BETWEEN first_ttl AND last_ttl AND labels > 0)
         AS router_addrs,
       coalesce(list(DISTINCT addr ORDER BY addr) FILTER (WHERE ttl = last_ttl + 1), []) AS exit_addrs,
       CAST(max_labels AS INTEGER) AS max_labels
FROM tunnels JOIN replies USING (agent_id, probe_src_addr, probe_dst_addr, probe_protocol,
                                 probe_src_port, probe_dst_port, date)
GROUP BY agent_id, probe_src_addr, probe_dst_addr, probe_protocol, probe_src_port, probe_dst_port, date,
         first_ttl, last_ttl, max_labels
