WITH t AS (
  SELECT DISTINCT *, replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '') AS sample
  FROM threshold_counts),
f AS (SELECT sample, file_path, max(written_at) AS ft FROM t GROUP BY sample, file_path),
w AS (SELECT sample, file_path FROM f
      QUALIFY row_number() OVER (PARTITION BY sample ORDER BY ft DESC, file_path DESC) = 1),
r AS (SELECT t.* FROM t JOIN w USING (sample, file_path))
SELECT sample, file_path, chrom, start_pos, end_pos, region, x0, x1, x10, x20, x30, x100, written_at FROM r
