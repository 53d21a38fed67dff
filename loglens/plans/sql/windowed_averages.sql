-- Reference result of windowed_averages, for DuckDB over the tables as views.
SELECT 'contentLength' AS field, '30m' AS horizon, ("timestamp" - to_microseconds(epoch_us("timestamp") % 1800000000)) AS window_start, (("timestamp" - to_microseconds(epoch_us("timestamp") % 1800000000)) + to_microseconds(1800000000)) AS window_end,
       avg(coalesce(contentLength, 0))::DOUBLE AS average
FROM requests WHERE "timestamp" IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'contentLength' AS field, '8h' AS horizon, ("timestamp" - to_microseconds(epoch_us("timestamp") % 28800000000)) AS window_start, (("timestamp" - to_microseconds(epoch_us("timestamp") % 28800000000)) + to_microseconds(28800000000)) AS window_end,
       avg(coalesce(contentLength, 0))::DOUBLE AS average
FROM requests WHERE "timestamp" IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'contentLength' AS field, '24h' AS horizon, ("timestamp" - to_microseconds(epoch_us("timestamp") % 86400000000)) AS window_start, (("timestamp" - to_microseconds(epoch_us("timestamp") % 86400000000)) + to_microseconds(86400000000)) AS window_end,
       avg(coalesce(contentLength, 0))::DOUBLE AS average
FROM requests WHERE "timestamp" IS NOT NULL GROUP BY ALL
