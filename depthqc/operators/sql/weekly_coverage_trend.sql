WITH t AS (SELECT DISTINCT * FROM threshold_counts),
w AS (SELECT *, date_trunc('week', CAST(timezone('UTC', written_at) AS DATE)) AS wk FROM t)
SELECT CAST(wk AS DATE) AS week_start, count(DISTINCT file_path) AS files,
       count(DISTINCT replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '')) AS labels,
       CAST(coalesce(sum(x0) FILTER (WHERE x0 IS NOT NULL AND x30 IS NOT NULL), 0) AS BIGINT) AS bases,
       CASE WHEN coalesce(sum(x0) FILTER (WHERE x0 IS NOT NULL AND x30 IS NOT NULL), 0) = 0 THEN NULL
            ELSE sum(x30) FILTER (WHERE x0 IS NOT NULL AND x30 IS NOT NULL)
                 / sum(x0) FILTER (WHERE x0 IS NOT NULL AND x30 IS NOT NULL) END AS frac_x30
FROM w GROUP BY wk
