-- Reference result of late_request_share, for DuckDB over the tables as views.
WITH seen AS (
  SELECT "timestamp", "timestamp" - to_microseconds(epoch_us("timestamp") % 1800000000) AS window_start,
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM ingress_messages
)
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, count(*) AS requests,
       count(*) FILTER (window_start + INTERVAL 30 MINUTE <= newest - INTERVAL 5 SECOND) AS late_requests,
       count(*) FILTER (window_start + INTERVAL 30 MINUTE <= newest - INTERVAL 5 SECOND) / count(*) AS late_share
FROM seen WHERE window_start IS NOT NULL GROUP BY window_start
