-- Reference result of daily_traffic_report, for DuckDB over the tables as views.
WITH timed AS (
  SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, coalesce(sourceIp, 'Not Defined') AS client,
         coalesce(contentLength, 0) AS length, coalesce(userAgent, 'Not Defined') AS agent
  FROM requests WHERE "timestamp" IS NOT NULL
),
families AS (
  SELECT agent, CASE WHEN agent = 'Not Defined' THEN agent
                     ELSE coalesce((SELECT r.family FROM browser_rules r WHERE regexp_matches(agent, r.pattern)
                                    ORDER BY r.priority LIMIT 1), 'Other') END AS family
  FROM (SELECT DISTINCT agent FROM timed)
),
leaders AS (
  SELECT day, family FROM timed JOIN families USING (agent) GROUP BY day, family
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, encode(family)) = 1
),
lengths AS (
  SELECT day, length, sum(count(*)) OVER (PARTITION BY day ORDER BY length) AS up_to, sum(count(*)) OVER (PARTITION BY day) AS total
  FROM timed GROUP BY day, length
),
percentiles AS (SELECT day, min(length) AS length FROM lengths WHERE up_to * 100 >= total * 95 GROUP BY day),
newcomers AS (
  SELECT day, count(*) AS n FROM (SELECT client, min(day) AS day FROM timed WHERE client <> 'Not Defined' GROUP BY client) GROUP BY day
)
SELECT t.day, count(*) AS requests, count(DISTINCT client) FILTER (client <> 'Not Defined') AS clients,
       coalesce(any_value(n.n), 0) AS new_clients, sum(t.length)::BIGINT AS body_bytes,
       any_value(p.length) AS p95_length, any_value(l.family) AS top_browser
FROM timed t JOIN leaders l ON l.day = t.day JOIN percentiles p ON p.day = t.day LEFT JOIN newcomers n ON n.day = t.day
GROUP BY t.day
