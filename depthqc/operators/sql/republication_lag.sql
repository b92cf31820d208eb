WITH f AS (SELECT file_path, replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '') AS label, max(written_at) AS ft FROM threshold_counts GROUP BY file_path)
SELECT label, count(*) AS files, min(ft) AS first_at, max(ft) AS last_at,
       (epoch_us(max(ft)) - epoch_us(min(ft))) / 86400000000.0 AS lag_days
FROM f GROUP BY label HAVING count(*) > 1
