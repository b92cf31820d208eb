WITH t AS (SELECT DISTINCT * FROM threshold_counts),
v AS (SELECT *, list_filter([x0, x1, x10, x20, x30, x100], lambda x: x IS NOT NULL) AS c FROM t),
rows_ AS (
  SELECT file_path, chrom, start_pos, end_pos, region, 'size' AS reason FROM v
  WHERE x0 IS DISTINCT FROM end_pos - start_pos
  UNION ALL
  SELECT file_path, chrom, start_pos, end_pos, region, 'order' FROM v
  WHERE c <> list_reverse_sort(c) OR list_min(c) < 0
  UNION ALL
  SELECT file_path, chrom, start_pos, end_pos, region, 'null_count' FROM v
  WHERE x1 IS NULL OR x10 IS NULL OR x20 IS NULL OR x30 IS NULL OR x100 IS NULL),
canc AS (
  SELECT file_path, CAST(NULL AS VARCHAR) AS chrom, CAST(NULL AS BIGINT) AS start_pos, CAST(NULL AS BIGINT) AS end_pos,
         region, 'cancelled' AS reason
  FROM t WHERE region IS NOT NULL GROUP BY file_path, region
  HAVING sum(x30 - x0) = 0 AND bool_or(coalesce(x30 - x0 <> 0, false)))
SELECT * FROM rows_ UNION ALL SELECT * FROM canc
