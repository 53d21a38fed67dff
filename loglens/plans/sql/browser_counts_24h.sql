-- Reference result of browser_counts_24h, for DuckDB over the tables as views.
WITH src AS (
  SELECT httpVersion, userAgent, sourceIp, contentLength, contentType, "timestamp" FROM requests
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
)
SELECT userAgent, ("timestamp" - to_microseconds(epoch_us("timestamp") % 86400000000)) AS window_start, (("timestamp" - to_microseconds(epoch_us("timestamp") % 86400000000)) + to_microseconds(86400000000)) AS window_end, count(*)::BIGINT AS count
FROM req WHERE "timestamp" IS NOT NULL GROUP BY ALL
