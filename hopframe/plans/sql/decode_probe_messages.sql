-- Probe payloads split into 48-byte frames, read from the hex text of each value. The first
-- whole frame that is not a probe frame decides: a probe layout with a protocol code
-- outside 1..3 is 'bad_protocol'; otherwise, as for a short tail, the segment table there
-- says whether the payload was cut ('truncated', whole frames before it are kept) or is
-- malformed ('bad_frame', no probes).
WITH m AS (
  SELECT topic, "partition", "offset", hex(value) AS hx, octet_length(value) AS n
  FROM probe_messages
  WHERE topic IN ('probes', 'probes-secondary') AND value IS NOT NULL
), c AS (
  SELECT topic, "partition", "offset", i, substr(hx, 96 * i + 1, 96) AS fh
  FROM (SELECT *, unnest(range(0, n // 48)) AS i FROM m)
), g AS (
  SELECT *,
    substr(g.fh, 1, 32) = '00000000050000000000000001000100'
      AND substr(g.fh, 49, 16) = '0100000082000000' AS layout_ok,
    try_cast('0x' || substr(g.fh, 47, 2) || substr(g.fh, 45, 2) AS INTEGER) AS code
  FROM c AS g
), firsts AS (
  SELECT topic, "partition", "offset",
         min(i) FILTER (WHERE NOT (layout_ok AND code BETWEEN 1 AND 3)) AS first_bad,
         arg_min(layout_ok, i) FILTER (WHERE NOT (layout_ok AND code BETWEEN 1 AND 3)) AS bad_layout_ok
  FROM g GROUP BY ALL
), s AS (
  SELECT m.*, f.first_bad, f.bad_layout_ok, n // 48 AS k,
         coalesce(f.first_bad, n // 48) * 48 AS pos
  FROM m LEFT JOIN firsts f USING (topic, "partition", "offset")
), e AS (
  SELECT *, n - pos AS rem, CASE WHEN n - pos >= 4 THEN try_cast('0x' || substr(hx, 2 * (pos) + 7, 2) || substr(hx, 2 * (pos) + 5, 2) || substr(hx, 2 * (pos) + 3, 2) || substr(hx, 2 * (pos) + 1, 2) AS BIGINT) + 1 END AS cnt
  FROM s
), t AS (
  SELECT *, (4 + 4 * cnt + 7) // 8 * 8 AS header,
         (4 + 4 * cnt + 7) // 8 * 8 + 8 * coalesce(list_sum(list_transform(
           range(0, least(coalesce(cnt, 0), greatest((rem - 4) // 4, 0))),
           lambda j: try_cast('0x' || substr(hx, 2 * (pos + 4 + 4 * j) + 7, 2) || substr(hx, 2 * (pos + 4 + 4 * j) + 5, 2) || substr(hx, 2 * (pos + 4 + 4 * j) + 3, 2) || substr(hx, 2 * (pos + 4 + 4 * j) + 1, 2) AS BIGINT))), 0) AS total
  FROM e
), r AS (
  SELECT topic, "partition", "offset",
    CASE WHEN first_bad IS NOT NULL AND bad_layout_ok THEN 'bad_protocol'
         WHEN pos = n THEN NULL
         WHEN rem < 4 OR rem < header OR total > rem THEN 'truncated'
         ELSE 'bad_frame' END AS error,
    first_bad, k
  FROM t
), kept AS (
  SELECT topic, "partition", "offset", error,
         CASE WHEN error IS NULL THEN k WHEN error = 'truncated' THEN coalesce(first_bad, k)
              ELSE 0 END AS keep
  FROM r
)
SELECT kept.topic, kept."partition", kept."offset",
       coalesce(list({'dst_addr': unhex(substr(g.fh, 65, 32)), 'src_port': try_cast('0x' || substr(g.fh, 35, 2) || substr(g.fh, 33, 2) AS INTEGER),
                      'dst_port': try_cast('0x' || substr(g.fh, 39, 2) || substr(g.fh, 37, 2) AS INTEGER),
                      'ttl': CAST(try_cast('0x' || substr(g.fh, 41, 2) AS INTEGER) AS INTEGER),
                      'protocol': CASE g.code WHEN 1 THEN 'UDP' WHEN 2 THEN 'ICMP' ELSE 'ICMPv6' END}
                     ORDER BY g.i) FILTER (WHERE g.i < kept.keep), []) AS probes,
       CAST(kept.keep AS INTEGER) AS n_probes, kept.error
FROM kept LEFT JOIN g USING (topic, "partition", "offset")
GROUP BY kept.topic, kept."partition", kept."offset", kept.keep, kept.error
