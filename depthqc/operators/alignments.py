"""Decoded read alignments: filtering, validation, flag census and the
reference intervals each read covers.

A record is ``(sample, read_id, flag, chrom, start_pos, mapq, cigar)`` with
SAM bit flags and a 0-based leftmost aligned base.  Records that count toward
depth are distinct, mapped, primary or supplementary, pass QC and are not
duplicates; no mapping-quality limit applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# SAM flag bits.
PAIRED_PROPERLY = 2
UNMAPPED = 4
SECONDARY = 256
QC_FAIL = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048
# Records with any of these bits never count toward depth.
EXCLUDED_FLAGS = UNMAPPED | SECONDARY | QC_FAIL | DUPLICATE

# A CIGAR string: one or more (positive length, operation) pairs.
CIGAR_PATTERN = r"^(0*[1-9][0-9]*[MIDNSHP=X])+$"

ALIGNMENT_COLUMNS = ("sample", "read_id", "flag", "chrom", "start_pos", "mapq", "cigar")


def has_flag(bits: int) -> Column:
    return F.col("flag").bitwiseAND(F.lit(bits)) != 0


def counts_toward_depth() -> Column:
    return (
        (F.col("flag").bitwiseAND(F.lit(EXCLUDED_FLAGS)) == 0)
        & (F.col("chrom") != "*") & (F.col("cigar") != "*")
    )


# Partitioning of kept records: one fragment's records land in one task, so
# the de-duplication and the mate merge share a single shuffle, and a hot
# sample spreads over its read ids.
FRAGMENT_KEY = ("sample", "chrom", "read_id")


def group_hash(*keys: str) -> Column:
    """64-bit hash of ``keys``, put first in a window's or aggregation's keys
    with the exact keys after it.

    Sorts compare an 8-byte prefix of their first key; sample names and read
    ids often share long prefixes (``SMP0000001``), which would leave every
    comparison to the full rows.  The hash makes the prefix decide almost
    every comparison, and the exact keys behind it keep groups exact even
    when two hashes collide.
    """
    return F.xxhash64(*keys).alias("key_hash")


def filter_alignments(reads: DataFrame) -> DataFrame:
    """Distinct records that count toward depth, columns unchanged.

    The filter runs before the shuffle, so excluded records never reach it.
    Rows are hash-partitioned by fragment and de-duplicated there: exact
    repeats are rare, so a map-side partial de-duplication would only cost
    time, and the fragment partitioning is what the mate merge needs next.
    """
    return reads.filter(counts_toward_depth()).repartition(*FRAGMENT_KEY).dropDuplicates()


def reference_length(cigar: Column) -> Column:
    """Bases of the reference a CIGAR spans (M, D, N, = and X lengths)."""
    lengths = F.regexp_extract_all(cigar, F.lit(r"([0-9]+)[MDN=X]"), 1)
    simple = F.regexp_extract(cigar, r"^([0-9]+)M$", 1)
    return F.when(simple != "", simple.cast("bigint")).otherwise(
        F.aggregate(lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint")))


def covered_length(text: Column) -> Column:
    """Bases that a CIGAR aligns (M, = and X lengths)."""
    lengths = F.regexp_extract_all(text, F.lit(r"([0-9]+)[M=X]"), 1)
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def cigar_blocks(start: Column, cigar: Column) -> Column:
    """Array of ``struct(start_pos, end_pos)`` blocks a CIGAR covers.

    D and N split blocks; M, = and X cover; I, S, H and P neither cover nor
    advance, so they never split a block.  The text between D/N operations is
    a segment whose covered length is its M/=/X sum; segment k starts after
    the covered lengths and gaps of segments 0..k-1.  A plain ``<n>M`` CIGAR
    (most reads) skips the array work.
    """
    segments = F.split(cigar, r"[0-9]+[DN]")
    covered = F.transform(segments, covered_length)
    gaps = F.transform(F.regexp_extract_all(cigar, F.lit(r"([0-9]+)[DN]"), 1), lambda x: x.cast("bigint"))
    steps = F.zip_with(covered, F.concat(gaps, F.array(F.lit(0).cast("bigint"))),
                       lambda c, g: c + F.coalesce(g, F.lit(0).cast("bigint")))
    offsets = F.transform(
        covered,
        lambda _, i: F.aggregate(F.slice(steps, F.lit(1), i), F.lit(0).cast("bigint"), lambda a, b: a + b))
    blocks = F.zip_with(
        offsets, covered,
        lambda off, n: F.struct((start + off).alias("start_pos"), (start + off + n).alias("end_pos")))
    general = F.filter(blocks, lambda b: b["end_pos"] > b["start_pos"])
    simple_len = F.regexp_extract(cigar, r"^([0-9]+)M$", 1)
    simple = F.array(F.struct(start.alias("start_pos"), (start + simple_len.cast("bigint")).alias("end_pos")))
    return F.when(simple_len != "", simple).otherwise(general)


def aligned_blocks(kept: DataFrame) -> DataFrame:
    """One row per covered block of each kept record:
    ``(sample, read_id, flag, chrom, start_pos, end_pos)``."""
    return kept.select(
        "sample", "read_id", "flag", "chrom",
        F.inline(cigar_blocks(F.col("start_pos"), F.col("cigar"))),
    ).filter(F.col("end_pos") > F.col("start_pos"))


def merge_mate_overlaps(blocks: DataFrame, *within: str) -> DataFrame:
    """Blocks with the bases shared by the two mates of a proper pair once.

    Blocks of properly paired, non-supplementary records are unioned per
    fragment into maximal intervals (overlapping or touching); all other
    blocks pass through unchanged.  One sort by fragment -- the partitioning
    the kept records already have, so no shuffle -- puts each block behind
    those it may join: it opens an interval if it starts beyond all of them,
    and the interval ends as far as they reached before the next one opens.
    Only blocks that agree on the columns ``within``, which are kept, join.
    """
    keys = (*FRAGMENT_KEY, *within)
    paired = has_flag(PAIRED_PROPERLY) & ~has_flag(SUPPLEMENTARY)
    by_start = Window.partitionBy("key_hash", *keys, "paired").orderBy("start_pos")
    reached = F.max("end_pos").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    furthest = F.max("end_pos").over(by_start.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    opening = (
        blocks.select(group_hash(*keys), *keys, paired.alias("paired"), "start_pos", "end_pos")
        .select("*", reached.alias("reached"), furthest.alias("furthest"))
        .filter(~F.col("paired") | F.col("reached").isNull() | (F.col("start_pos") > F.col("reached")))
    )
    union_end = F.coalesce(F.lead("reached").over(by_start), F.col("furthest"))
    return opening.select(
        "sample", "read_id", "chrom", *within, "start_pos", F.when(F.col("paired"), union_end).otherwise(F.col("end_pos")).alias("end_pos"))


def covered_intervals(reads: DataFrame) -> DataFrame:
    """Reads straight to depth-contributing intervals (filter, blocks, mates)."""
    return merge_mate_overlaps(aligned_blocks(filter_alignments(reads)))


def kept_samples(reads: DataFrame) -> DataFrame:
    """Samples with at least one record that counts toward depth."""
    return reads.filter(counts_toward_depth()).select("sample").distinct()


def reads_of(reads: DataFrame, samples: DataFrame) -> DataFrame:
    """The records of ``samples``, a list with one row per sample, which is sent to the records.

    Otherwise all records would be shuffled by sample, a hot sample to one task.
    """
    return reads.join(F.broadcast(samples), "sample", "left_semi")


def alignment_validation(reads: DataFrame, contigs: DataFrame) -> DataFrame:
    """Failing checks per distinct (record key, reason), with the row count ``n``.

    The contig dictionary is a broadcast lookup (a reference-genome constant).
    """
    known = F.broadcast(contigs.select("chrom", "length", F.lit(True).alias("known")))
    r = reads.join(known, "chrom", "left")
    valid_cigar = F.col("cigar").rlike(CIGAR_PATTERN)
    reasons = F.array_compact(F.array(
        F.when((F.col("chrom") != "*") & F.col("known").isNull(), F.lit("unknown_contig")),
        F.when((F.col("cigar") != "*") & ~valid_cigar, F.lit("bad_cigar")),
        F.when(F.col("known") & valid_cigar & (
            (F.col("start_pos") < 0)
            | (F.col("start_pos") + reference_length(F.col("cigar")) > F.col("length"))), F.lit("out_of_bounds")),
        F.when(~has_flag(UNMAPPED) & ((F.col("chrom") == "*") | (F.col("cigar") == "*")),
               F.lit("unmapped_placed_inconsistent")),
    ))
    return (
        r.select("sample", "read_id", "flag", "chrom", "start_pos", "cigar", F.explode(reasons).alias("reason"))
        .groupBy("sample", "read_id", "flag", "chrom", "start_pos", "cigar", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def split_valid(reads: DataFrame, contigs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing, quarantined) records by the checks of ``alignment_validation``."""
    bad = alignment_validation(reads, contigs).select(
        "sample", "read_id", "flag", "chrom", "start_pos", "cigar").distinct()
    keys = ["sample", "read_id", "flag", "chrom", "start_pos", "cigar"]
    return reads.join(bad, keys, "left_anti"), reads.join(bad, keys, "left_semi")


def read_flag_summary(reads: DataFrame) -> DataFrame:
    """Per-sample flag census over distinct records.

    One aggregation over all columns counts each distinct record and its
    copies (partitioned by fragment, as repeats are rare a map-side partial
    count would not shrink the data); the per-sample sums then run on the
    distinct rows with partial aggregation.
    """
    copies = reads.repartition(*FRAGMENT_KEY).groupBy(*ALIGNMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    primary_like = (F.col("flag").bitwiseAND(F.lit(UNMAPPED | SECONDARY | SUPPLEMENTARY)) == 0)
    return copies.groupBy("sample").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(has_flag(SECONDARY)).alias("secondary"),
        F.count_if(has_flag(SUPPLEMENTARY)).alias("supplementary"),
        F.count_if(has_flag(DUPLICATE)).alias("duplicates"),
        F.count_if(has_flag(QC_FAIL)).alias("qc_fail"),
        F.count_if(has_flag(UNMAPPED)).alias("unmapped"),
        F.count_if(has_flag(PAIRED_PROPERLY) & ~has_flag(UNMAPPED)).alias("proper_pairs"),
        F.count_if(~has_flag(UNMAPPED) & (F.col("mapq") == 0)).alias("mapq0"),
        F.try_divide(F.count_if(primary_like & has_flag(DUPLICATE)).cast("double"),
                     F.count_if(primary_like).cast("double")).alias("duplicate_rate"),
    )
