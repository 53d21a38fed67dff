-- Reference result of compact_metric_log, for DuckDB over the tables as views.
WITH decoded AS (
  SELECT "partition", "offset", data_type,
         CASE WHEN regexp_matches(data_type, '^(.*)-([a-z]+)-window-([^-]+)$') THEN regexp_extract(data_type, '^(.*)-([a-z]+)-window-([^-]+)$', 1) END AS field,
         CASE WHEN regexp_matches(data_type, '^(.*)-([a-z]+)-window-([^-]+)$') THEN regexp_extract(data_type, '^(.*)-([a-z]+)-window-([^-]+)$', 2) END AS stat,
         CASE WHEN regexp_matches(data_type, '^(.*)-([a-z]+)-window-([^-]+)$') THEN regexp_extract(data_type, '^(.*)-([a-z]+)-window-([^-]+)$', 3) END AS horizon,
         t
  FROM (SELECT *, CASE WHEN json_type(t, '$.data_type') = 'VARCHAR' THEN json_extract_string(t, '$.data_type') END AS data_type
        FROM (SELECT "partition", "offset", CASE WHEN json_type(v) = 'OBJECT' THEN v END AS t
              FROM (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS v FROM metric_log))
        WHERE t IS NOT NULL)
  WHERE regexp_matches(data_type, '^(.*)-([a-z]+)-window-([^-]+)$')
),
metrics AS (
  SELECT "partition", "offset", data_type, field, stat, horizon,
         CASE WHEN stat = 'count' THEN
              CASE WHEN json_type(t, '$."' || field || '"') = 'VARCHAR' THEN json_extract_string(t, '$."' || field || '"')
                   WHEN json_type(t, '$."' || field || '"') = 'NULL' THEN NULL
                   ELSE json_extract(t, '$."' || field || '"')::VARCHAR END END AS key,
         CASE WHEN json_type(t, '$.window') = 'OBJECT' AND json_type(t, '$.window.start') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(t, '$.window.start') AS TIMESTAMPTZ) END AS window_start,
         CASE WHEN json_type(t, '$.window') = 'OBJECT' AND json_type(t, '$.window.end') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(t, '$.window.end') AS TIMESTAMPTZ) END AS window_end,
         CASE WHEN json_type(t, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.count')::VARCHAR AS BIGINT) END AS count,
         CASE WHEN json_type(t, '$.average') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(t, '$.average')::DOUBLE END AS average
  FROM decoded
),
known AS (
  SELECT * FROM metrics
  WHERE ((field IN ('userAgent', 'httpVersion', 'sourceIp', 'contentType') AND stat = 'count')
         OR (field = 'contentLength' AND stat = 'average'))
    AND horizon IN ('running', '30m', '8h', '24h')
),
compacted AS (
  SELECT field, stat, horizon, key, window_start, window_end, count, average, "offset"
  FROM known
  QUALIFY row_number() OVER (PARTITION BY field, stat, horizon, key, window_start ORDER BY "offset" DESC) = 1
)
SELECT * FROM compacted
