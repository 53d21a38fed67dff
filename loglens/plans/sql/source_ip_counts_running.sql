-- Reference result of source_ip_counts_running, for DuckDB over the tables as views.
SELECT sourceIp, count(*)::BIGINT AS count FROM (SELECT coalesce(sourceIp, 'Not Defined') AS sourceIp, "timestamp" FROM requests) GROUP BY sourceIp
