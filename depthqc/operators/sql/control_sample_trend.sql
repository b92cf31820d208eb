WITH t AS (SELECT DISTINCT * FROM threshold_counts WHERE replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '') = 'md_CTRLPOOL01'),
pf AS (
  SELECT file_path, max(written_at) AS written_at, count(*) AS targets,
         CAST(coalesce(sum(x0) FILTER (WHERE x0 IS NOT NULL AND x30 IS NOT NULL), 0) AS BIGINT) AS bases,
         sum(x30) FILTER (WHERE x0 IS NOT NULL AND x30 IS NOT NULL) AS s30
  FROM t GROUP BY file_path),
reg AS (
  SELECT file_path, region, CASE WHEN bool_or(x30 IS NULL OR x0 IS NULL) THEN NULL ELSE sum(x30 - x0) END AS d
  FROM t WHERE region IS NOT NULL GROUP BY ALL),
ro AS (SELECT file_path, count(*) FILTER (WHERE d < 0) AS regions_out FROM reg GROUP BY file_path),
x AS (SELECT pf.*, CASE WHEN bases = 0 THEN NULL ELSE s30 / bases END AS frac_x30,
             coalesce(ro.regions_out, 0) AS regions_out
      FROM pf LEFT JOIN ro USING (file_path))
SELECT file_path, written_at, targets, bases, frac_x30, regions_out,
       lag(frac_x30) OVER (ORDER BY written_at, file_path) AS prev_frac_x30
FROM x
