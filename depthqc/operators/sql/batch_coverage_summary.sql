WITH t AS (SELECT DISTINCT *, CASE WHEN contains(file_path, '/') THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1)
                                   ELSE file_path END AS folder FROM threshold_counts)
SELECT folder, count(DISTINCT file_path) AS files, count(*) AS rows,
       CAST(coalesce(sum(x0) FILTER (WHERE x0 IS NOT NULL AND x30 IS NOT NULL), 0) AS BIGINT) AS bases,
       CASE WHEN coalesce(sum(x0) FILTER (WHERE x0 IS NOT NULL AND x30 IS NOT NULL), 0) = 0 THEN NULL
            ELSE sum(x30) FILTER (WHERE x0 IS NOT NULL AND x30 IS NOT NULL)
                 / sum(x0) FILTER (WHERE x0 IS NOT NULL AND x30 IS NOT NULL) END AS frac_x30,
       min(written_at) AS first_at, max(written_at) AS last_at
FROM t GROUP BY folder
