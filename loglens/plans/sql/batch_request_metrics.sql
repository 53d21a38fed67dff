-- Reference result of batch_request_metrics, for DuckDB over the tables as views.
WITH src AS (
  SELECT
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
),
filled AS (
  SELECT coalesce(httpVersion, 'Not Defined') AS httpVersion, coalesce(userAgent, 'Not Defined') AS userAgent,
         coalesce(sourceIp, 'Not Defined') AS sourceIp, coalesce(contentLength, 0) AS contentLength,
         coalesce(contentType, 'Not Defined') AS contentType, "timestamp"
  FROM src
),
families AS (
  SELECT agent, CASE WHEN agent IS NULL THEN NULL WHEN agent = 'Not Defined' THEN 'Not Defined'
            ELSE coalesce((SELECT r.family FROM browser_rules r WHERE regexp_matches(agent, r.pattern)
                           ORDER BY r.priority LIMIT 1), 'Other') END AS family
  FROM (SELECT DISTINCT userAgent AS agent FROM filled)
),
req AS (
  SELECT f.httpVersion, fa.family AS userAgent, f.sourceIp, f.contentLength, f.contentType, f."timestamp"
  FROM filled f JOIN families fa ON fa.agent = f.userAgent
),
long AS (
  SELECT 'userAgent' AS field, userAgent AS key, "timestamp" FROM req
  UNION ALL
  SELECT 'httpVersion' AS field, httpVersion AS key, "timestamp" FROM req
  UNION ALL
  SELECT 'sourceIp' AS field, sourceIp AS key, "timestamp" FROM req
  UNION ALL
  SELECT 'contentType' AS field, contentType AS key, "timestamp" FROM req
)
SELECT field, 'count' AS stat, 'running' AS horizon, key, NULL::TIMESTAMPTZ AS window_start,
       NULL::TIMESTAMPTZ AS window_end, count(*)::BIGINT AS count, NULL::DOUBLE AS average
FROM long GROUP BY field, key
UNION ALL
SELECT 'contentLength', 'average', 'running', NULL::VARCHAR, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ,
       NULL::BIGINT, coalesce(avg(contentLength), 0.0)::DOUBLE
FROM req
UNION ALL
SELECT field, 'count', '30m', key, ("timestamp" - to_microseconds(epoch_us("timestamp") % 1800000000)), (("timestamp" - to_microseconds(epoch_us("timestamp") % 1800000000)) + to_microseconds(1800000000)),
       count(*)::BIGINT, NULL::DOUBLE
FROM long WHERE "timestamp" IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'contentLength', 'average', '30m', NULL::VARCHAR, ("timestamp" - to_microseconds(epoch_us("timestamp") % 1800000000)), (("timestamp" - to_microseconds(epoch_us("timestamp") % 1800000000)) + to_microseconds(1800000000)),
       NULL::BIGINT, avg(contentLength)::DOUBLE
FROM req WHERE "timestamp" IS NOT NULL GROUP BY ALL
UNION ALL
SELECT field, 'count', '8h', key, ("timestamp" - to_microseconds(epoch_us("timestamp") % 28800000000)), (("timestamp" - to_microseconds(epoch_us("timestamp") % 28800000000)) + to_microseconds(28800000000)),
       count(*)::BIGINT, NULL::DOUBLE
FROM long WHERE "timestamp" IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'contentLength', 'average', '8h', NULL::VARCHAR, ("timestamp" - to_microseconds(epoch_us("timestamp") % 28800000000)), (("timestamp" - to_microseconds(epoch_us("timestamp") % 28800000000)) + to_microseconds(28800000000)),
       NULL::BIGINT, avg(contentLength)::DOUBLE
FROM req WHERE "timestamp" IS NOT NULL GROUP BY ALL
UNION ALL
SELECT field, 'count', '24h', key, ("timestamp" - to_microseconds(epoch_us("timestamp") % 86400000000)), (("timestamp" - to_microseconds(epoch_us("timestamp") % 86400000000)) + to_microseconds(86400000000)),
       count(*)::BIGINT, NULL::DOUBLE
FROM long WHERE "timestamp" IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'contentLength', 'average', '24h', NULL::VARCHAR, ("timestamp" - to_microseconds(epoch_us("timestamp") % 86400000000)), (("timestamp" - to_microseconds(epoch_us("timestamp") % 86400000000)) + to_microseconds(86400000000)),
       NULL::BIGINT, avg(contentLength)::DOUBLE
FROM req WHERE "timestamp" IS NOT NULL GROUP BY ALL
