WITH t AS (
  SELECT DISTINCT *, replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '') AS sample
  FROM threshold_counts),
f AS (SELECT sample, file_path, max(written_at) AS ft FROM t GROUP BY sample, file_path),
w AS (SELECT sample, file_path FROM f
      QUALIFY row_number() OVER (PARTITION BY sample ORDER BY ft DESC, file_path DESC) = 1),
r AS (SELECT t.* FROM t JOIN w USING (sample, file_path)),
grep_ AS (
  SELECT sample, split_part(region, '.', 1) AS gene_name,
         CASE WHEN bool_or(x0 IS NULL OR x30 IS NULL) THEN NULL ELSE CAST(sum(x30 - x0) AS BIGINT) END AS deficit
  FROM r WHERE region IS NOT NULL GROUP BY ALL),
gs AS (SELECT *, CASE WHEN deficit = 0 THEN 'OK' WHEN deficit < 0 THEN 'OUT' END AS status FROM grep_),
x AS (
  SELECT gene_name, count(status) AS samples, count(*) FILTER (WHERE status = 'OUT') AS out_samples,
         CASE WHEN count(status) = 0 THEN NULL ELSE (count(*) FILTER (WHERE status = 'OUT')) / count(status) END AS out_fraction,
         CAST(coalesce(sum(deficit), 0) AS BIGINT) AS total_deficit
  FROM gs GROUP BY gene_name)
SELECT *, CAST(dense_rank() OVER (ORDER BY out_fraction DESC NULLS LAST) AS INTEGER) AS rank FROM x
