-- Reference result of spool_backlog, for DuckDB over the tables as views.
SELECT modification_time - to_microseconds(epoch_us(modification_time) % 1800000000) AS window_start,
       modification_time - to_microseconds(epoch_us(modification_time) % 1800000000) + INTERVAL 30 MINUTE AS window_end,
       count(*) AS files, sum(length)::BIGINT AS total_bytes
FROM spool_files WHERE regexp_extract(path, '^(.*)/[^/]+$', 1) = '/srv/reqlog/spool'
GROUP BY ALL
