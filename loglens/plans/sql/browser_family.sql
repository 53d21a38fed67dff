-- Reference result of browser_family, for DuckDB over the tables as views.
SELECT agent AS user_agent, CASE WHEN agent IS NULL THEN NULL WHEN agent = 'Not Defined' THEN 'Not Defined'
            ELSE coalesce((SELECT r.family FROM browser_rules r WHERE regexp_matches(agent, r.pattern)
                           ORDER BY r.priority LIMIT 1), 'Other') END AS family
FROM (SELECT DISTINCT userAgent AS agent FROM requests)
