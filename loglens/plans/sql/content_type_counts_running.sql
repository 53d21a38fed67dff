-- Reference result of content_type_counts_running, for DuckDB over the tables as views.
SELECT contentType, count(*)::BIGINT AS count FROM (SELECT coalesce(contentType, 'Not Defined') AS contentType, "timestamp" FROM requests) GROUP BY contentType
