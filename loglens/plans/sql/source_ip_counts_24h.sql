-- Reference result of source_ip_counts_24h, for DuckDB over the tables as views.
SELECT sourceIp, ("timestamp" - to_microseconds(epoch_us("timestamp") % 86400000000)) AS window_start, (("timestamp" - to_microseconds(epoch_us("timestamp") % 86400000000)) + to_microseconds(86400000000)) AS window_end, count(*)::BIGINT AS count
FROM (SELECT coalesce(sourceIp, 'Not Defined') AS sourceIp, "timestamp" FROM requests) WHERE "timestamp" IS NOT NULL GROUP BY ALL
