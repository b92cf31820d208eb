WITH f AS (SELECT ord, string_split(line, chr(9)) AS f FROM gtf_lines WHERE NOT starts_with(line, '#')),
gp AS (SELECT ord, regexp_extract(f[9], 'gene_id "([^"]*)"', 1) AS gene,
              regexp_extract(f[9], 'transcript_id "([^"]*)"', 1) AS transcript
       FROM f WHERE len(f) >= 9),
gtfp AS (SELECT min(ord) AS ord, gene, transcript FROM gp WHERE gene <> '' AND transcript <> '' GROUP BY gene, transcript)
SELECT ord, gene, transcript FROM gtfp
