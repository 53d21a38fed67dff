-- Reference result of traffic_breakdown, for DuckDB over the tables as views.
WITH timed AS (
  SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, coalesce(userAgent, 'Not Defined') AS agent,
         coalesce(httpVersion, 'Not Defined') AS http_version, coalesce(contentType, 'Not Defined') AS type,
         nullif(sourceIp, 'Not Defined') AS client, coalesce(contentLength, 0) AS length
  FROM requests WHERE "timestamp" IS NOT NULL
),
families AS (
  SELECT agent, CASE WHEN agent = 'Not Defined' THEN agent
                     ELSE coalesce((SELECT r.family FROM browser_rules r WHERE regexp_matches(agent, r.pattern)
                                    ORDER BY r.priority LIMIT 1), 'Other') END AS browser
  FROM (SELECT DISTINCT agent FROM timed)
),
typed AS (
  SELECT *, CASE WHEN type = 'Not Defined' THEN type
                 ELSE translate(trim(split_part(type, ';', 1), ' ' || chr(9)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS media_type
  FROM timed JOIN families USING (agent)
)
SELECT day, browser, http_version, media_type, count(*) AS requests, count(DISTINCT client) AS clients, sum(length)::BIGINT AS body_bytes
FROM typed GROUP BY CUBE (day, browser, http_version, media_type) HAVING count(*) > 0
