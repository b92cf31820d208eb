WITH t AS (
  SELECT DISTINCT *, replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '') AS sample
  FROM threshold_counts),
f AS (SELECT sample, file_path, max(written_at) AS ft FROM t GROUP BY sample, file_path),
w AS (SELECT sample, file_path FROM f
      QUALIFY row_number() OVER (PARTITION BY sample ORDER BY ft DESC, file_path DESC) = 1),
r AS (SELECT t.* FROM t JOIN w USING (sample, file_path)),
g AS (
  SELECT sample, split_part(region, '.', 1) AS gene_name,
         CASE WHEN bool_or(x0 IS NULL OR x30 IS NULL) THEN NULL ELSE CAST(sum(x30 - x0) AS BIGINT) END AS deficit,
         CASE WHEN bool_or(x0 IS NULL OR x30 IS NULL) THEN NULL ELSE CAST(sum(x0) AS BIGINT) END AS size
  FROM r WHERE region IS NOT NULL GROUP BY ALL)
SELECT sample, gene_name, deficit, size,
       CASE WHEN deficit = 0 THEN 'OK' WHEN deficit < 0 THEN 'OUT' END AS status,
       CAST(deficit AS VARCHAR) || '/' || CAST(size AS VARCHAR) AS score
FROM g
