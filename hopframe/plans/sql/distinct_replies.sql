-- Exact repeated replies collapsed, with their copy counts.
SELECT timeReceivedNs, agentId, probeDstAddr, probeTtl, replySrcAddr, count(*) AS n_copies
FROM raw_replies
GROUP BY timeReceivedNs, agentId, replySrcAddr, replyDstAddr, replyId, replySize, replyTtl,
         replyQuotedTtl, replyProtocol, replyIcmpType, replyIcmpCode, replyMplsLabel,
         probeSrcAddr, probeDstAddr, probeId, probeSize, probeTtl, probeProtocol,
         probeSrcPort, probeDstPort, rtt
