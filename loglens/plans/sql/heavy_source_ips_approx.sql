-- Reference result of heavy_source_ips_approx, for DuckDB over the tables as views.
WITH ips AS (SELECT coalesce(sourceIp, 'Not Defined') AS sourceIp FROM requests),
total AS (SELECT count(*) AS n FROM ips)
SELECT sourceIp, count(*)::BIGINT AS count_est, (count(*) / (SELECT n FROM total))::DOUBLE AS share
FROM ips GROUP BY sourceIp
HAVING count(*) >= 0.001 * (SELECT n FROM total)
