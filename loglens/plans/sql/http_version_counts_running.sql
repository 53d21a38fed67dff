-- Reference result of http_version_counts_running, for DuckDB over the tables as views.
SELECT httpVersion, count(*)::BIGINT AS count FROM (SELECT coalesce(httpVersion, 'Not Defined') AS httpVersion, "timestamp" FROM requests) GROUP BY httpVersion
