"""Sex-chromosome dosage per sample, to catch sample swaps before reports go out.

A sample's covered bases on chrX and chrY, per base of contig, are compared
with the same figure over the autosomes.  Two X copies give an X ratio near
1 and a Y ratio near 0; one X and one Y give roughly 0.5 and a clearly
non-zero Y ratio.  The inferred karyotype can then be checked against the
sex recorded for the sample: a mismatch points to a swapped or mislabelled
file.

Capture panels rarely hold as many targets on chrX and chrY as on the
autosomes, so stretches of the genome on or near a target are left out of both
the bases and the lengths: only reads that fell beside the panel are compared.

The work is one pass over the depth-contributing intervals: each interval
is clipped to its contig (a broadcast dictionary of at most 24 contigs, by
the name patterns below), split at fixed stretches, and summed per sample with
map-side partial aggregation, so only a few rows per sample and task are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Autosome names, with or without the "chr" prefix: 1 to 22.
AUTOSOME_PATTERN = r"^(chr)?([1-9]|1[0-9]|2[0-2])$"
# Sex-chromosome names, with or without the "chr" prefix.
X_NAMES = ("chrX", "X")
Y_NAMES = ("chrY", "Y")
# X ratio at or above which a sample is taken to carry two X copies.
TWO_X_RATIO = 0.75
# Y ratio at or above which a sample is taken to carry a Y.
Y_PRESENT_RATIO = 0.1
# Bases on each side of a target that its fragments still reach, and bases of a
# stretch that is left out as a whole.
TARGET_FLANK, STRETCH = 500, 1_000


def _contig_class(chrom: Column) -> Column:
    return (
        F.when(chrom.rlike(AUTOSOME_PATTERN), F.lit("autosome"))
        .when(chrom.isin(*X_NAMES), F.lit("x"))
        .when(chrom.isin(*Y_NAMES), F.lit("y"))
    )


def karyotype(x_ratio: Column, y_ratio: Column) -> Column:
    """``XX``, ``XY`` or ``ambiguous`` from the two dosage ratios; NULL when
    either ratio is unknown."""
    return (
        F.when(x_ratio.isNull() | y_ratio.isNull(), F.lit(None).cast("string"))
        .when((x_ratio >= TWO_X_RATIO) & (y_ratio < Y_PRESENT_RATIO), F.lit("XX"))
        .when((x_ratio < TWO_X_RATIO) & (y_ratio >= Y_PRESENT_RATIO), F.lit("XY"))
        .otherwise(F.lit("ambiguous"))
    )


def _stretches(start: Column, end: Column) -> Column:
    return F.explode(F.when(end > start, F.sequence(F.floor(start / STRETCH), F.floor((end - 1) / STRETCH))))


def _inside(start: Column, end: Column) -> Column:
    """Bases of ``[start, end)`` in the row's stretch."""
    return F.least(end, (F.col("stretch") + 1) * STRETCH) - F.greatest(start, F.col("stretch") * STRETCH)


def sex_chromosome_dosage(intervals: DataFrame, contigs: DataFrame, samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Per sample: mean depth over the autosomes, chrX and chrY (covered
    bases away from ``targets``, divided by the length of such stretches), X and Y relative to the
    autosomes, and the inferred karyotype.

    ``intervals`` are depth-contributing intervals (mate overlaps counted
    once); ``samples`` lists every sample to report, so a sample with no
    bases on these contigs still gets a row (zero depths, NULL ratios).
    """
    dictionary = contigs.select("chrom", "length", _contig_class(F.col("chrom")).alias("cls")).filter(
        F.col("cls").isNotNull() & (F.col("length") > 0))
    near_start = F.greatest(F.col("start_pos") - TARGET_FLANK, F.lit(0))
    near_end = F.least(F.col("end_pos") + TARGET_FLANK, F.col("length"))
    near_targets = targets.select("chrom", "start_pos", "end_pos").join(F.broadcast(dictionary), "chrom").select(
        "chrom", "length", _stretches(near_start, near_end).alias("stretch")).distinct()
    left_out = near_targets.groupBy("chrom").agg(F.sum(_inside(F.lit(0), F.col("length"))).alias("left_out"))
    compared = dictionary.join(left_out, "chrom", "left").withColumn("left", F.col("length") - F.coalesce("left_out", F.lit(0)))
    lengths = {
        cls: compared.select(F.sum(F.when(F.col("cls") == cls, F.col("left")))).scalar()
        for cls in ("autosome", "x", "y")
    }
    start, end = F.greatest(F.col("start_pos"), F.lit(0)), F.least(F.col("end_pos"), F.col("length"))
    clipped = intervals.join(F.broadcast(dictionary), "chrom", "inner").select(
        "sample", "chrom", "cls", start.alias("start"), end.alias("end"), _stretches(start, end).alias("stretch")
    ).join(near_targets, ["chrom", "stretch"], "left_anti").select(
        "sample", "cls", _inside(F.col("start"), F.col("end")).alias("bases"))
    per_sample = clipped.groupBy("sample").agg(*[
        F.sum(F.when(F.col("cls") == cls, F.col("bases")).otherwise(0)).alias(f"{cls}_bases")
        for cls in ("autosome", "x", "y")
    ])
    zero = F.lit(0).cast("bigint")
    depth = {cls: F.try_divide(F.coalesce(F.col(f"{cls}_bases"), zero).cast("double"), lengths[cls].cast("double"))
             for cls in ("autosome", "x", "y")}
    ratio = {cls: F.try_divide(depth[cls], F.when(depth["autosome"] > 0, depth["autosome"]))
             for cls in ("x", "y")}
    return (
        samples.select("sample").distinct().join(per_sample, "sample", "left")
        .select(
            "sample",
            depth["autosome"].alias("autosome_depth"),
            depth["x"].alias("x_depth"),
            depth["y"].alias("y_depth"),
            ratio["x"].alias("x_ratio"),
            ratio["y"].alias("y_ratio"),
        )
        .withColumn("karyotype", karyotype(F.col("x_ratio"), F.col("y_ratio")))
    )
