-- Per stored date partition: rows and receive-time range.
WITH n AS (
  SELECT DATE '1970-01-01' + CAST((timeReceivedNs - (((timeReceivedNs % 86400000000000) + 86400000000000) % 86400000000000)) // 86400000000000 AS INTEGER) AS date,
         timeReceivedNs
  FROM raw_replies
)
SELECT date, count(*) AS n_rows, min(timeReceivedNs) AS min_time_received_ns,
       max(timeReceivedNs) AS max_time_received_ns
FROM n GROUP BY date
