-- Reference result of malformed_ingress, for DuckDB over the tables as views.
SELECT "partition", "offset", "timestamp", try(decode(value)) AS value
FROM ingress_messages
WHERE NOT coalesce(json_type(CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END) = 'OBJECT', false)
