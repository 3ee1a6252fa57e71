-- For k routers seen at a hop, n flows are needed: the first whose chance to miss one more is small.
WITH RECURSIVE replies AS (
  SELECT agentId AS agent_id, probeDstAddr AS dst_addr, probeDstPort AS dst_port, probeTtl AS ttl,
         CASE probeProtocol WHEN 17 THEN 'UDP' WHEN 1 THEN 'ICMP' WHEN 58 THEN 'ICMPv6' END AS protocol,
         probeSrcPort AS port, replySrcAddr AS router
  FROM traced_replies
  WHERE timeReceivedNs >= 0 AND octet_length(replySrcAddr) = 16 AND octet_length(replyDstAddr) = 16
    AND octet_length(probeSrcAddr) = 16 AND octet_length(probeDstAddr) = 16
), hops AS (
  SELECT * EXCLUDE (port, router), count(DISTINCT router) AS k, count(DISTINCT port) AS f
  FROM replies WHERE protocol IS NOT NULL GROUP BY ALL HAVING NOT bool_or(router = dst_addr)
), flows(k, n, missed) AS (
  SELECT DISTINCT k, 0, k + 1.0::DOUBLE FROM hops
  UNION ALL SELECT k, n + 1, missed * k / (k + 1) FROM flows WHERE missed > 0.05
), needed AS (
  SELECT k, max(n) AS n FROM flows GROUP BY k
), free AS (
  SELECT h.*, n, p.port,
         row_number() OVER (PARTITION BY agent_id, dst_addr, dst_port, ttl, protocol ORDER BY p.port)
           AS place
  FROM hops h JOIN needed USING (k) CROSS JOIN LATERAL (SELECT unnest(range(24000, 24000 + n)) AS port) p
  WHERE f < n AND NOT EXISTS (
    FROM replies r WHERE r.agent_id = h.agent_id AND r.dst_addr = h.dst_addr
      AND r.dst_port = h.dst_port AND r.ttl = h.ttl AND r.protocol = h.protocol AND r.port = p.port)
)
SELECT agent_id, dst_addr, CAST(port AS INTEGER) AS src_port, dst_port, ttl, protocol
FROM free WHERE place <= n - f
