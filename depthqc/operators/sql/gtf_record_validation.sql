WITH f AS (SELECT ord, string_split(line, chr(9)) AS f FROM gtf_lines WHERE NOT starts_with(line, '#'))
SELECT ord, CASE WHEN len(f) >= 9 THEN f[3] END AS feature,
       CASE WHEN len(f) < 9 THEN 'fields'
            WHEN NOT regexp_full_match(f[4], '[0-9]+') OR NOT regexp_full_match(f[5], '[0-9]+')
                 OR CAST(f[4] AS HUGEINT) > CAST(f[5] AS HUGEINT) THEN 'coordinates'
            WHEN regexp_extract(f[9], 'gene_id \"([^\"]*)\"', 1) = '' THEN 'no_gene'
            WHEN regexp_extract(f[9], 'transcript_id \"([^\"]*)\"', 1) = '' THEN 'no_transcript' END AS reason
FROM f
