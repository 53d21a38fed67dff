-- Reference result of http_version_counts_24h, for DuckDB over the tables as views.
SELECT httpVersion, ("timestamp" - to_microseconds(epoch_us("timestamp") % 86400000000)) AS window_start, (("timestamp" - to_microseconds(epoch_us("timestamp") % 86400000000)) + to_microseconds(86400000000)) AS window_end, count(*)::BIGINT AS count
FROM (SELECT coalesce(httpVersion, 'Not Defined') AS httpVersion, "timestamp" FROM requests) WHERE "timestamp" IS NOT NULL GROUP BY ALL
