-- Reference result of read_ingress_log, for DuckDB over the tables as views.
SELECT "partition", "offset", "timestamp", decode(value) AS value FROM ingress_messages
