SELECT a.ord AS ord_a, b.ord AS ord_b, a.chrom,
       least(a.end_pos, b.end_pos) - greatest(a.start_pos, b.start_pos) AS overlap,
       a.start_pos = b.start_pos AND a.end_pos = b.end_pos AS same_interval
FROM targets a JOIN targets b ON a.chrom = b.chrom AND a.ord < b.ord
WHERE least(a.end_pos, b.end_pos) - greatest(a.start_pos, b.start_pos) > 0
