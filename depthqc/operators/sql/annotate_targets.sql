WITH raw AS (
  SELECT ord, trim(substr(line, 1, instr(line, ';') - 1), ' ' || chr(9) || chr(13)) AS g,
         trim(substr(line, instr(line, ';') + 1), ' ' || chr(9) || chr(13)) AS tr
  FROM transcript_map_lines WHERE contains(line, ';')),
parsed AS (
  SELECT ord,
         CASE WHEN len(g) >= 2 AND g[1] = '"' AND g[-1] = '"' THEN g[2:-2] ELSE g END AS gene,
         CASE WHEN len(tr) >= 2 AND tr[1] = '"' AND tr[-1] = '"' THEN tr[2:-2] ELSE tr END AS transcript
  FROM raw),
ok AS (SELECT * FROM parsed WHERE gene <> '' AND transcript <> ''),
pairs AS (SELECT min(ord) AS ord, gene, transcript, split_part(transcript, '.', 1) AS transcript_id
          FROM ok GROUP BY gene, transcript),
tids AS (SELECT DISTINCT split_part(name, '.', 1) AS tid FROM targets WHERE name IS NOT NULL),
filt AS (SELECT ord, gene, transcript_id FROM pairs WHERE transcript_id IN (SELECT tid FROM tids)),
lookup AS (SELECT transcript_id, arg_max(gene, ord) AS gene FROM filt GROUP BY transcript_id),
ann AS (
  SELECT t.ord, t.chrom, t.start_pos, t.end_pos,
         CASE WHEN coalesce(l.gene, split_part(t.name, '.', 1)) <> split_part(t.name, '.', 1)
              THEN l.gene || '.' || t.name ELSE t.name END
         || '_' || t.chrom || ':' || CAST(t.start_pos AS VARCHAR) || '-' || CAST(t.end_pos AS VARCHAR) AS name,
         t.score, t.strand
  FROM targets t LEFT JOIN lookup l ON l.transcript_id = split_part(t.name, '.', 1)
  WHERE t.name IS NOT NULL)
SELECT * FROM ann
