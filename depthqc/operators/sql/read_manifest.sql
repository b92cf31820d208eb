WITH m AS (SELECT min(ord) AS ord, p AS path FROM
  (SELECT ord, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS p FROM manifest_lines) WHERE p <> '' GROUP BY p) SELECT ord, path FROM m
