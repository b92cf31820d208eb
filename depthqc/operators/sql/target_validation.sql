WITH t AS (
  SELECT targets.*, c.length, c.chrom IS NOT NULL AS known,
         row_number() OVER (PARTITION BY targets.chrom, start_pos, end_pos, name, score, strand ORDER BY ord) AS copy
  FROM targets LEFT JOIN contigs c ON c.chrom = targets.chrom)
SELECT ord, 'unknown_contig' AS reason FROM t WHERE NOT known
UNION ALL SELECT ord, 'empty_interval' FROM t WHERE end_pos <= start_pos
UNION ALL SELECT ord, 'out_of_bounds' FROM t WHERE start_pos < 0 OR (known AND end_pos > length)
UNION ALL SELECT ord, 'no_name' FROM t WHERE name IS NULL OR name = ''
UNION ALL SELECT ord, 'repeated_line' FROM t WHERE copy > 1
