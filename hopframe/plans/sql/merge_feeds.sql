-- The two probe topics merged, repeats kept.
SELECT topic, "partition", "offset", value FROM probe_messages WHERE topic = 'probes'
UNION ALL
SELECT topic, "partition", "offset", value FROM probe_messages WHERE topic = 'probes-secondary'
