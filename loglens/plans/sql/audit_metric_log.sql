-- Reference result of audit_metric_log, for DuckDB over the tables as views.
WITH expected AS ({batch_request_metrics}),
published AS ({compact_metric_log}),
joined AS (
  SELECT coalesce(e.field, p.field) AS field, coalesce(e.stat, p.stat) AS stat, coalesce(e.horizon, p.horizon) AS horizon,
         coalesce(e.key, p.key) AS key, coalesce(e.window_start, p.window_start) AS window_start,
         CASE WHEN p.field IS NULL THEN 'missing' WHEN e.field IS NULL THEN 'extra'
              WHEN e.stat = 'count' AND e.count IS DISTINCT FROM p.count
                OR e.stat = 'average' AND (p.average IS NULL OR abs(p.average - e.average) > 1e-9 * abs(e.average)) THEN 'different' END AS status,
         e.count AS expected_count, p.count AS published_count, e.average AS expected_average, p.average AS published_average
  FROM expected e FULL JOIN published p
    ON e.field = p.field AND e.stat = p.stat AND e.horizon = p.horizon
   AND coalesce('=' || e.key, '') = coalesce('=' || p.key, '')
   AND coalesce(epoch_us(e.window_start), -1) = coalesce(epoch_us(p.window_start), -1)
)
SELECT * FROM joined WHERE status IS NOT NULL
