WITH c AS (SELECT *, count(*) AS copies FROM alignments GROUP BY ALL)
SELECT sample, count(*) AS records, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE flag & 256 <> 0) AS secondary,
       count(*) FILTER (WHERE flag & 2048 <> 0) AS supplementary,
       count(*) FILTER (WHERE flag & 1024 <> 0) AS duplicates,
       count(*) FILTER (WHERE flag & 512 <> 0) AS qc_fail,
       count(*) FILTER (WHERE flag & 4 <> 0) AS unmapped,
       count(*) FILTER (WHERE flag & 2 <> 0 AND flag & 4 = 0) AS proper_pairs,
       count(*) FILTER (WHERE flag & 4 = 0 AND mapq = 0) AS mapq0,
       CASE WHEN count(*) FILTER (WHERE flag & 2308 = 0) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE flag & 2308 = 0 AND flag & 1024 <> 0)) / (count(*) FILTER (WHERE flag & 2308 = 0)) END AS duplicate_rate
FROM c GROUP BY sample
