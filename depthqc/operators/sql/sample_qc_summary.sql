WITH t AS (
  SELECT DISTINCT *, replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '') AS sample
  FROM threshold_counts),
f AS (SELECT sample, file_path, max(written_at) AS ft FROM t GROUP BY sample, file_path),
w AS (SELECT sample, file_path FROM f
      QUALIFY row_number() OVER (PARTITION BY sample ORDER BY ft DESC, file_path DESC) = 1),
r AS (SELECT t.* FROM t JOIN w USING (sample, file_path)),
rep AS (
  SELECT sample, region,
         CASE WHEN bool_or(x0 IS NULL OR x30 IS NULL) THEN NULL ELSE CAST(sum(x30 - x0) AS BIGINT) END AS deficit,
         CASE WHEN bool_or(x0 IS NULL OR x30 IS NULL) THEN NULL ELSE CAST(sum(x0) AS BIGINT) END AS size
  FROM r WHERE region IS NOT NULL GROUP BY sample, region),
rs AS (SELECT *, CASE WHEN deficit = 0 THEN 'OK' WHEN deficit < 0 THEN 'OUT' END AS status,
              CAST(deficit AS VARCHAR) || '/' || CAST(size AS VARCHAR) AS score FROM rep),
q AS (
  SELECT sample, count(*) AS targets,
         count(*) FILTER (WHERE x0 IS NULL OR x20 IS NULL OR x30 IS NULL OR x100 IS NULL) AS null_rows,
         coalesce(sum(x0) FILTER (WHERE x0 IS NOT NULL AND x20 IS NOT NULL AND x30 IS NOT NULL AND x100 IS NOT NULL), 0) AS bases,
         sum(x20) FILTER (WHERE x0 IS NOT NULL AND x20 IS NOT NULL AND x30 IS NOT NULL AND x100 IS NOT NULL) AS s20,
         sum(x30) FILTER (WHERE x0 IS NOT NULL AND x20 IS NOT NULL AND x30 IS NOT NULL AND x100 IS NOT NULL) AS s30,
         sum(x100) FILTER (WHERE x0 IS NOT NULL AND x20 IS NOT NULL AND x30 IS NOT NULL AND x100 IS NOT NULL) AS s100
  FROM r GROUP BY sample)
SELECT q.sample, q.targets, q.null_rows, CAST(q.bases AS BIGINT) AS bases,
       CASE WHEN q.bases = 0 THEN NULL ELSE q.s20 / q.bases END AS frac_x20,
       CASE WHEN q.bases = 0 THEN NULL ELSE q.s30 / q.bases END AS frac_x30,
       CASE WHEN q.bases = 0 THEN NULL ELSE q.s100 / q.bases END AS frac_x100,
       (SELECT count(*) FROM rs WHERE rs.sample = q.sample AND status = 'OK') AS regions_ok,
       (SELECT count(*) FROM rs WHERE rs.sample = q.sample AND status = 'OUT') AS regions_out
FROM q
