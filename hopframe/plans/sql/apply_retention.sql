-- Rows kept by a 7-day retention as of 2026-05-25, per date.
WITH n AS (
  SELECT DATE '1970-01-01' + CAST((timeReceivedNs - (((timeReceivedNs % 86400000000000) + 86400000000000) % 86400000000000)) // 86400000000000 AS INTEGER) AS date
  FROM raw_replies
)
SELECT date, count(*) AS n_rows FROM n WHERE date > DATE '2026-05-25' - INTERVAL 7 DAY GROUP BY date
