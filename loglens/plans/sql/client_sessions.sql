-- Reference result of client_sessions, for DuckDB over the tables as views.
WITH known AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY sourceIp ORDER BY "timestamp") <= INTERVAL 30 MINUTE AS joined
  FROM requests WHERE "timestamp" IS NOT NULL AND sourceIp <> 'Not Defined'
),
numbered AS (
  SELECT *, sum(CASE WHEN joined THEN 0 ELSE 1 END) OVER (PARTITION BY sourceIp ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS visit
  FROM known
)
SELECT sourceIp, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS requests,
       sum(coalesce(contentLength, 0))::BIGINT AS body_bytes
FROM numbered GROUP BY sourceIp, visit
