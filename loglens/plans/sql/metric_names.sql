-- Reference result of metric_names, for DuckDB over the tables as views.
WITH tags AS (
  SELECT json_extract_string(t, '$.data_type') AS data_type
  FROM (SELECT CASE WHEN json_type(v) = 'OBJECT' THEN v END AS t
        FROM (SELECT CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS v FROM metric_log))
  WHERE json_type(t, '$.data_type') = 'VARCHAR'
)
SELECT data_type, field, stat, horizon,
       coalesce(((field IN ('userAgent', 'httpVersion', 'sourceIp', 'contentType') AND stat = 'count')
                 OR (field = 'contentLength' AND stat = 'average'))
                AND horizon IN ('running', '30m', '8h', '24h'), false) AS known,
       messages
FROM (SELECT data_type,
             CASE WHEN regexp_matches(data_type, '^(.*)-([a-z]+)-window-([^-]+)$') THEN regexp_extract(data_type, '^(.*)-([a-z]+)-window-([^-]+)$', 1) END AS field,
             CASE WHEN regexp_matches(data_type, '^(.*)-([a-z]+)-window-([^-]+)$') THEN regexp_extract(data_type, '^(.*)-([a-z]+)-window-([^-]+)$', 2) END AS stat,
             CASE WHEN regexp_matches(data_type, '^(.*)-([a-z]+)-window-([^-]+)$') THEN regexp_extract(data_type, '^(.*)-([a-z]+)-window-([^-]+)$', 3) END AS horizon,
             count(*)::BIGINT AS messages
      FROM tags GROUP BY data_type)
