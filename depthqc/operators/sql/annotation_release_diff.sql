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
f AS (SELECT ord, string_split(line, chr(9)) AS f FROM gtf_lines WHERE NOT starts_with(line, '#')),
gp AS (SELECT ord, regexp_extract(f[9], 'gene_id "([^"]*)"', 1) AS gene,
              regexp_extract(f[9], 'transcript_id "([^"]*)"', 1) AS transcript
       FROM f WHERE len(f) >= 9),
gtfp AS (SELECT min(ord) AS ord, gene, transcript FROM gp WHERE gene <> '' AND transcript <> '' GROUP BY gene, transcript),
a AS (SELECT split_part(transcript, '.', 1) AS transcript_id, list_sort(list(DISTINCT gene)) AS gtf_genes FROM gtfp GROUP BY 1),
b AS (SELECT transcript_id, list_sort(list(DISTINCT gene)) AS map_genes FROM pairs GROUP BY 1)
SELECT a.transcript_id, a.gtf_genes, b.map_genes FROM a JOIN b USING (transcript_id) WHERE a.gtf_genes <> b.map_genes
