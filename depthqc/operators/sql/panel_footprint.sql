WITH t AS (SELECT chrom, start_pos, end_pos, ord FROM targets WHERE end_pos > start_pos),
s AS (SELECT *, max(end_pos) OVER (PARTITION BY chrom ORDER BY start_pos, end_pos, ord
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM t),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR start_pos > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY chrom ORDER BY start_pos, end_pos, ord) AS grp FROM s)
SELECT chrom, min(start_pos) AS start_pos, max(end_pos) AS end_pos, count(*) AS n_targets FROM g GROUP BY chrom, grp
