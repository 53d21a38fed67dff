-- Reference result of content_length_average_8h, for DuckDB over the tables as views.
SELECT ("timestamp" - to_microseconds(epoch_us("timestamp") % 28800000000)) AS window_start, (("timestamp" - to_microseconds(epoch_us("timestamp") % 28800000000)) + to_microseconds(28800000000)) AS window_end,
       avg(coalesce(contentLength, 0))::DOUBLE AS average
FROM requests WHERE "timestamp" IS NOT NULL GROUP BY ALL
