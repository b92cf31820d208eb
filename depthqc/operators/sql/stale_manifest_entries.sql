WITH m AS (SELECT min(ord) AS ord, p AS path FROM
  (SELECT ord, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS p FROM manifest_lines) WHERE p <> '' GROUP BY p),
f AS (SELECT file_path, replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '') AS label, max(written_at) AS ft FROM threshold_counts GROUP BY file_path),
w AS (SELECT label, file_path AS newer_path FROM f
      QUALIFY row_number() OVER (PARTITION BY label ORDER BY ft DESC, file_path DESC) = 1)
SELECT m.path, m.ord, f.label, w.newer_path, w.newer_path IN (SELECT path FROM m) AS newer_listed
FROM m JOIN f ON f.file_path = m.path JOIN w ON w.label = f.label
WHERE w.newer_path <> m.path
