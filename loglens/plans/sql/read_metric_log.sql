-- Reference result of read_metric_log, for DuckDB over the tables as views.
SELECT "partition", "offset", "timestamp", decode("key") AS message_key, decode(value) AS value FROM metric_log
