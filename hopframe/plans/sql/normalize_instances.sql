-- The fleet dimension: defaults for zero or missing settings, a default instance for the
-- extra fleet agent 'vp-spare-12' when it has no row, and the first row per instance id.
WITH d AS (SELECT DISTINCT * FROM instances), n AS (
  SELECT agent_id, CAST(position AS INTEGER) AS position,
         CAST(coalesce(instance_id, 0) AS INTEGER) AS instance_id,
         CAST(CASE WHEN coalesce(batch_size, 0) = 0 THEN 100 ELSE batch_size END AS BIGINT) AS batch_size,
         CAST(CASE WHEN coalesce(packets, 0) = 0 THEN 1 ELSE packets END AS BIGINT) AS packets,
         CAST(CASE WHEN coalesce(probing_rate, 0) = 0 THEN 100 ELSE probing_rate END AS BIGINT) AS probing_rate,
         CASE WHEN coalesce(rate_limiting_method, '') = '' THEN 'auto'
              ELSE lower(rate_limiting_method) END AS rate_limiting_method,
         coalesce(dry_run, false) AS dry_run, coalesce(integrity_check, false) AS integrity_check,
         CAST(min_ttl AS INTEGER) AS min_ttl, CAST(max_ttl AS INTEGER) AS max_ttl, interface,
         src_ipv4_prefix, src_ipv6_prefix
  FROM d
  UNION ALL
  SELECT 'vp-spare-12', 0, 0, 100, 1, 100, 'auto', false, false, NULL, NULL, NULL, NULL, NULL
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE agent_id = 'vp-spare-12')
)
SELECT *, row_number() OVER (PARTITION BY agent_id, instance_id ORDER BY position) = 1 AS is_primary
FROM n
