-- Reference result of decode_requests, for DuckDB over the tables as views.
SELECT "partition", "offset",
    CASE WHEN ok THEN (CASE WHEN json_type(t, '$.httpVersion') = 'VARCHAR' THEN json_extract_string(t, '$.httpVersion')
                            WHEN json_type(t, '$.httpVersion') = 'NULL' THEN NULL
                            ELSE json_extract(t, '$.httpVersion')::VARCHAR END) END AS httpVersion,
    CASE WHEN ok THEN (CASE WHEN json_type(t, '$.userAgent') = 'VARCHAR' THEN json_extract_string(t, '$.userAgent')
                            WHEN json_type(t, '$.userAgent') = 'NULL' THEN NULL
                            ELSE json_extract(t, '$.userAgent')::VARCHAR END) END AS userAgent,
    CASE WHEN ok THEN (CASE WHEN json_type(t, '$.sourceIp') = 'VARCHAR' THEN json_extract_string(t, '$.sourceIp')
                            WHEN json_type(t, '$.sourceIp') = 'NULL' THEN NULL
                            ELSE json_extract(t, '$.sourceIp')::VARCHAR END) END AS sourceIp,
    CASE WHEN ok AND json_type(t, '$.contentLength') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(t, '$.contentLength')::VARCHAR AS INTEGER) END AS contentLength,
    CASE WHEN ok THEN (CASE WHEN json_type(t, '$.contentType') = 'VARCHAR' THEN json_extract_string(t, '$.contentType')
                            WHEN json_type(t, '$.contentType') = 'NULL' THEN NULL
                            ELSE json_extract(t, '$.contentType')::VARCHAR END) END AS contentType,
    "timestamp" AS "timestamp"
  FROM (SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS ok, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS t
        FROM (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS v FROM ingress_messages ))
