-- Reference result of archive_requests, for DuckDB over the tables as views.
WITH decoded AS ({decode_requests}), malformed AS ({malformed_ingress})
SELECT DISTINCT ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, "partition", "offset", "timestamp",
       httpVersion, userAgent, sourceIp, contentLength, contentType
FROM decoded ANTI JOIN malformed USING ("partition", "offset")
