-- Reference result of read_spool, for DuckDB over the tables as views.
SELECT path, content AS value, modification_time AS "timestamp" FROM spool_files WHERE regexp_extract(path, '^(.*)/[^/]+$', 1) = '/srv/reqlog/spool'
