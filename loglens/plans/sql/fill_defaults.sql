-- Reference result of fill_defaults, for DuckDB over the tables as views.
SELECT coalesce(httpVersion, 'Not Defined') AS httpVersion, coalesce(userAgent, 'Not Defined') AS userAgent,
       coalesce(sourceIp, 'Not Defined') AS sourceIp, coalesce(contentLength, 0) AS contentLength,
       coalesce(contentType, 'Not Defined') AS contentType, "timestamp"
FROM requests
