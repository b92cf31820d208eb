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
ge AS (SELECT *, split_part(region, '.', 1) AS gene_name FROM rs)
SELECT sample, gene_name,
       CASE WHEN bool_or(deficit IS NULL) THEN NULL ELSE CAST(sum(deficit) AS BIGINT) END AS gene_deficit,
       coalesce(list_sort(list(DISTINCT region) FILTER (WHERE status = 'OUT')), []) AS failing_regions,
       CAST(count(DISTINCT region) FILTER (WHERE status = 'OUT') AS INTEGER) AS n_failing,
       CAST(-coalesce(sum(deficit) FILTER (WHERE status = 'OUT'), 0) AS BIGINT) AS missing_bases
FROM ge GROUP BY sample, gene_name
HAVING CASE WHEN bool_or(deficit IS NULL) THEN NULL ELSE sum(deficit) END < 0
