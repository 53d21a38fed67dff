-- Reference result of browser_rule_coverage, for DuckDB over the tables as views.
WITH agents AS (
  SELECT userAgent AS agent, count(*) AS n FROM requests WHERE userAgent <> 'Not Defined' GROUP BY userAgent
),
matches AS (
  SELECT r.priority, a.n, row_number() OVER (PARTITION BY a.agent ORDER BY r.priority) = 1 AS decides
  FROM agents a JOIN browser_rules r ON regexp_matches(a.agent, r.pattern)
)
SELECT r.priority, r.pattern, r.family, count(*) FILTER (decides) AS agents, coalesce(sum(n) FILTER (decides), 0)::BIGINT AS requests,
       count(*) FILTER (NOT decides) AS shadowed_agents, coalesce(sum(n) FILTER (NOT decides), 0)::BIGINT AS shadowed_requests
FROM browser_rules r LEFT JOIN matches m ON m.priority = r.priority
GROUP BY r.priority, r.pattern, r.family
