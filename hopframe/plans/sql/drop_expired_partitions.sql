-- Date partitions of the stored feed and whether a 7-day retention as of 2026-05-25 drops them.
WITH n AS (
  SELECT DATE '1970-01-01' + CAST((timeReceivedNs - (((timeReceivedNs % 86400000000000) + 86400000000000) % 86400000000000)) // 86400000000000 AS INTEGER) AS date
  FROM raw_replies
)
SELECT date, count(*) AS n_rows, date + INTERVAL 7 DAY <= DATE '2026-05-25' AS dropped
FROM n GROUP BY date
