-- The two default probe topics with all eight columns unchanged.
SELECT * FROM probe_messages WHERE topic IN ('probes', 'probes-secondary')
