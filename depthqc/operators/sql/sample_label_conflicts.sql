WITH f AS (SELECT file_path, replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '') AS label, max(written_at) AS ft FROM threshold_counts GROUP BY file_path),
l AS (SELECT label, list_sort(list(file_path)) AS paths,
             arg_max(file_path, (ft, file_path)) AS chosen_path FROM f GROUP BY label),
c AS (SELECT lower(label) AS folded, count(*) AS n FROM l GROUP BY 1)
SELECT l.label, l.paths, l.chosen_path, c.n > 1 AS case_clash
FROM l JOIN c ON lower(l.label) = c.folded
WHERE len(l.paths) > 1 OR c.n > 1
