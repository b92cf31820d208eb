WITH t AS (SELECT DISTINCT * FROM threshold_counts)
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, count(DISTINCT file_path) AS files,
       count(*) AS rows, count(DISTINCT replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '')) AS labels
FROM t GROUP BY 1
