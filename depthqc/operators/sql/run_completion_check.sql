WITH ids AS (SELECT split_part(regexp_extract(cram_path, '[^/]*$'), '.', 1) AS sample_id, count(*) AS submissions FROM sample_sheet GROUP BY 1),
pub AS (SELECT DISTINCT replace(regexp_extract(file_path, '[^/\\]*$'), '.thresholds.bed.gz', '') AS label FROM threshold_counts),
lst AS (SELECT DISTINCT replace(regexp_extract(p, '[^/\\]*$'), '.thresholds.bed.gz', '') AS label
        FROM (SELECT trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS p FROM manifest_lines) WHERE p <> ''),
x AS (SELECT sample_id, submissions,
             sample_id IN (SELECT sample FROM alignments) AS has_reads,
             'md_' || sample_id IN (SELECT label FROM pub) AS published,
             'md_' || sample_id IN (SELECT label FROM lst) AS listed FROM ids)
SELECT *, has_reads AND published AND listed AS complete FROM x
