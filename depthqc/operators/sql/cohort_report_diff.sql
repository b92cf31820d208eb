WITH r AS (SELECT *, CASE WHEN strpos(file_path, '/') > 0 THEN regexp_extract(file_path, '^(.*)/[^/]*$', 1) ELSE file_path END AS folder
           FROM threshold_counts),
fo AS (SELECT folder, row_number() OVER (ORDER BY max(written_at) DESC, folder DESC) AS fpos FROM r GROUP BY folder),
f AS (SELECT file_path, folder, replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '') AS label,
             max(written_at) AS ft FROM r GROUP BY file_path, folder),
c AS (SELECT f.*, CASE WHEN fo.fpos = 1 THEN 'new' ELSE 'old' END AS side,
             row_number() OVER (PARTITION BY label, fo.fpos ORDER BY ft DESC, file_path DESC) AS pos
      FROM f JOIN fo USING (folder) WHERE fo.fpos <= 2 AND (SELECT count(*) FROM fo) >= 2),
p AS (SELECT file_path, label, side FROM c WHERE pos = 1
      AND label IN (SELECT label FROM c WHERE pos = 1 GROUP BY label HAVING count(*) = 2)),
t AS (SELECT DISTINCT threshold_counts.* FROM threshold_counts JOIN p USING (file_path) WHERE region IS NOT NULL),
d AS (SELECT p.label, p.side, t.region,
             CASE WHEN bool_or(x30 IS NULL OR x0 IS NULL) THEN NULL ELSE CAST(sum(x30 - x0) AS BIGINT) END AS deficit
      FROM t JOIN p USING (file_path) GROUP BY ALL),
s AS (SELECT *, CASE WHEN deficit = 0 THEN 'OK' WHEN deficit < 0 THEN 'OUT' END AS status FROM d),
old AS (SELECT * FROM s WHERE side = 'old'), new AS (SELECT * FROM s WHERE side = 'new')
SELECT coalesce(old.label, new.label) AS label, coalesce(old.region, new.region) AS region,
       old.status AS old_status, new.status AS new_status, old.deficit AS old_deficit, new.deficit AS new_deficit
FROM old FULL OUTER JOIN new ON old.label = new.label AND old.region = new.region
WHERE old.label IS NULL OR new.label IS NULL OR old.status IS DISTINCT FROM new.status
