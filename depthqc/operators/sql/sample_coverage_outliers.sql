WITH t AS (
  SELECT DISTINCT *, replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '') AS sample
  FROM threshold_counts),
f AS (SELECT sample, file_path, max(written_at) AS ft FROM t GROUP BY sample, file_path),
w AS (SELECT sample, file_path FROM f
      QUALIFY row_number() OVER (PARTITION BY sample ORDER BY ft DESC, file_path DESC) = 1),
r AS (SELECT t.* FROM t JOIN w USING (sample, file_path)),
q AS (SELECT sample,
             sum(x30) FILTER (WHERE x0 IS NOT NULL AND x20 IS NOT NULL AND x30 IS NOT NULL AND x100 IS NOT NULL)
             / nullif(sum(x0) FILTER (WHERE x0 IS NOT NULL AND x20 IS NOT NULL AND x30 IS NOT NULL AND x100 IS NOT NULL), 0)
             AS frac_x30
      FROM r GROUP BY sample),
fr AS (SELECT * FROM q WHERE frac_x30 IS NOT NULL),
m AS (SELECT median(frac_x30) AS m FROM fr),
d AS (SELECT median(abs(frac_x30 - m)) AS mad FROM fr, m),
z AS (SELECT sample, frac_x30,
             CASE WHEN mad = 0 THEN NULL ELSE (frac_x30 - m) / (1.4826 * mad) END AS robust_z FROM fr, m, d)
SELECT sample, frac_x30, robust_z, coalesce(abs(robust_z) > 3.5, false) AS outlier FROM z
