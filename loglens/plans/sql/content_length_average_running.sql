-- Reference result of content_length_average_running, for DuckDB over the tables as views.
SELECT coalesce(avg(coalesce(contentLength, 0)), 0.0)::DOUBLE AS average FROM requests
