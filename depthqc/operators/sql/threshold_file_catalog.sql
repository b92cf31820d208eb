SELECT file_path, replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '') AS label,
       lower(file_path) LIKE '%.thresholds.bed.gz' AS suffix_ok,
       count(*) AS n_rows, max(written_at) AS written_at
FROM threshold_counts GROUP BY file_path
