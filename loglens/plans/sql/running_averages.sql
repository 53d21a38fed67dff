-- Reference result of running_averages, for DuckDB over the tables as views.
SELECT 'contentLength' AS field, coalesce(avg(coalesce(contentLength, 0)), 0.0)::DOUBLE AS average FROM requests
