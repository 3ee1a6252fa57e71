-- The ten most recently received replies, ties broken by the table key.
WITH n AS (
  SELECT
    DATE '1970-01-01' + CAST((timeReceivedNs - (((timeReceivedNs % 86400000000000) + 86400000000000) % 86400000000000)) // 86400000000000 AS INTEGER) AS date,
    CAST(1779667200000000000 AS BIGINT) AS time_inserted_ns,
    timeReceivedNs AS time_received_ns,
    make_timestamp((timeReceivedNs - (((timeReceivedNs % 1000) + 1000) % 1000)) // 1000) AS time_received,
    agentId AS agent_id, replySrcAddr AS reply_src_addr, replyDstAddr AS reply_dst_addr,
    replyId AS reply_id, replySize AS reply_size, replyTtl AS reply_ttl,
    replyQuotedTtl AS reply_quoted_ttl, replyProtocol AS reply_protocol,
    replyIcmpType AS reply_icmp_type, replyIcmpCode AS reply_icmp_code,
    list_transform(replyMplsLabel, lambda x: {'label': x.label, 'exp': x.exp, 's_bit': x.sBit, 'ttl': x.ttl}) AS reply_mpls_labels,
    probeSrcAddr AS probe_src_addr, probeDstAddr AS probe_dst_addr, probeId AS probe_id,
    probeSize AS probe_size, probeTtl AS probe_ttl, probeProtocol AS probe_protocol,
    probeSrcPort AS probe_src_port, probeDstPort AS probe_dst_port, rtt
  FROM raw_replies
)
SELECT CAST(row_number() OVER (ORDER BY time_received_ns DESC, agent_id, probe_protocol,
         probe_src_addr, probe_dst_addr, probe_src_port, probe_dst_port, probe_ttl) AS INTEGER) AS rank, *
FROM n
ORDER BY time_received_ns DESC, agent_id, probe_protocol, probe_src_addr, probe_dst_addr,
         probe_src_port, probe_dst_port, probe_ttl
LIMIT 10
