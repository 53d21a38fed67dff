-- Reference result of traffic_alerts, for DuckDB over the tables as views.
WITH counts AS (SELECT field, '=' || key AS key, window_start, count FROM ({windowed_counts}) WHERE horizon = '30m'),
loads AS (
  SELECT * FROM counts
  UNION ALL
  SELECT 'all', '', window_start, sum(count)::BIGINT FROM counts WHERE field = 'httpVersion' GROUP BY window_start
),
compared AS (
  SELECT coalesce(a.field, b.field) AS field, coalesce(a.key, b.key) AS key,
         coalesce(a.window_start, b.window_start + INTERVAL 168 HOUR) AS window_start,
         coalesce(a.count, 0) AS count, coalesce(b.count, 0) AS previous
  FROM loads a FULL JOIN loads b ON a.field = b.field AND a.key = b.key AND a.window_start = b.window_start + INTERVAL 168 HOUR
)
SELECT field, CASE WHEN field <> 'all' THEN key[2:] END AS key, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
       CASE WHEN count >= 20 AND count >= 2 * previous THEN 'surge' ELSE 'drop' END AS kind, count, previous
FROM compared
WHERE window_start BETWEEN (SELECT min(window_start) + INTERVAL 168 HOUR FROM loads) AND (SELECT max(window_start) FROM loads)
  AND (count >= 20 AND count >= 2 * previous OR previous >= 20 AND 2 * count <= previous)
