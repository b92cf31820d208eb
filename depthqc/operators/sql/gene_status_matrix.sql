WITH t AS (
  SELECT DISTINCT *, replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '') AS sample
  FROM threshold_counts),
f AS (SELECT sample, file_path, max(written_at) AS ft FROM t GROUP BY sample, file_path),
w AS (SELECT sample, file_path FROM f
      QUALIFY row_number() OVER (PARTITION BY sample ORDER BY ft DESC, file_path DESC) = 1),
r AS (SELECT t.* FROM t JOIN w USING (sample, file_path)),
u AS (
  SELECT 1 AS threshold, sample, region, x0, x1 AS xt FROM r UNION ALL
  SELECT 10, sample, region, x0, x10 FROM r UNION ALL
  SELECT 20, sample, region, x0, x20 FROM r UNION ALL
  SELECT 30, sample, region, x0, x30 FROM r UNION ALL
  SELECT 100, sample, region, x0, x100 FROM r),
g AS (
  SELECT threshold, sample, split_part(region, '.', 1) AS gene_name,
         CASE WHEN bool_or(x0 IS NULL OR xt IS NULL) THEN NULL ELSE CAST(sum(xt - x0) AS BIGINT) END AS deficit,
         CASE WHEN bool_or(x0 IS NULL OR xt IS NULL) THEN NULL ELSE CAST(sum(x0) AS BIGINT) END AS size
  FROM u WHERE region IS NOT NULL GROUP BY ALL),
m AS (SELECT *, CASE WHEN deficit = 0 THEN 'OK' WHEN deficit < 0 THEN 'OUT' END AS status,
             CAST(deficit AS VARCHAR) || '/' || CAST(size AS VARCHAR) AS score FROM g),
anchor AS (SELECT threshold, min(sample) AS sample FROM m GROUP BY threshold),
smp AS (SELECT DISTINCT threshold, sample FROM m)
SELECT CAST(a.threshold AS INTEGER) AS threshold, a.gene_name, s.sample, x.status, x.score
FROM (SELECT m.threshold, m.gene_name FROM m JOIN anchor USING (threshold, sample)) a
JOIN smp s ON s.threshold = a.threshold
LEFT JOIN m x ON x.threshold = a.threshold AND x.gene_name = a.gene_name AND x.sample = s.sample
