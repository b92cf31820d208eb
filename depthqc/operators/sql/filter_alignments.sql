SELECT DISTINCT * FROM alignments WHERE (flag & 1796) = 0 AND chrom <> '*' AND cigar <> '*'
