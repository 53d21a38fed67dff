-- Reference result of extract_requests, for DuckDB over the tables as views.
SELECT request_id,
http_version AS httpVersion, list_filter(map_entries(headers), lambda e: lower(e.key) = 'user-agent')[1].value AS userAgent, remote_address AS sourceIp,
         TRY_CAST(TRY_CAST(nullif(regexp_extract(list_filter(map_entries(headers), lambda e: lower(e.key) = 'content-length')[1].value, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([+-]?[0-9]+)', 1), '') AS BIGINT) AS INTEGER) AS contentLength,
         list_filter(map_entries(headers), lambda e: lower(e.key) = 'content-type')[1].value AS contentType, "timestamp"
FROM raw_requests
