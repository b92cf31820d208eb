"""Failure risk of panel targets for a sample not yet sequenced.

Past reports give, per target locus, how many current sample files reported
it and how many fell short of 30X.  Targets with little history borrow
strength from similar targets: the prior is the pooled failure rate of
targets in the same length band and contig class, and each target's risk is
the beta-binomial posterior mean ``(failed + k * prior) / (reports + k)``.
Targets never reported get their prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthqc.operators.thresholds import resolve_current

# Weight of the band prior, in pseudo-reports.
PRIOR_WEIGHT = 5.0


def contig_class(chrom) -> F.Column:
    c = F.col(chrom) if isinstance(chrom, str) else chrom
    return (
        F.when(c.rlike(r"^chr[0-9]+$"), F.lit("autosome"))
        .when(c.isin("chrX", "chrY"), F.lit("sex"))
        .when(c == "chrM", F.lit("mito"))
        .otherwise(F.lit("other"))
    )


def target_features(targets: DataFrame) -> DataFrame:
    """Panel features known before sequencing: length band and contig class."""
    length = F.greatest(F.col("end_pos") - F.col("start_pos"), F.lit(0))
    band = F.when(length > 0, F.floor(F.log2(length.cast("double")))).otherwise(F.lit(-1)).cast("int")
    return targets.select("ord", "chrom", "start_pos", "end_pos", band.alias("length_band"),
                          contig_class("chrom").alias("contig_class"))


def failure_history(threshold_rows: DataFrame, threshold: int = 30) -> DataFrame:
    """Per locus: current sample files reporting it and how many failed."""
    xt = f"x{threshold}"
    rows = resolve_current(threshold_rows).filter(F.col(xt).isNotNull() & F.col("x0").isNotNull())
    per_sample = rows.groupBy("sample", "chrom", "start_pos", "end_pos").agg(
        F.bool_or(F.col(xt) < F.col("x0")).alias("failed"))
    return per_sample.groupBy("chrom", "start_pos", "end_pos").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_if("failed").alias("n_failed"))


def failure_risk(targets: DataFrame, threshold_rows: DataFrame, threshold: int = 30,
                 prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Per target line: history, band prior and smoothed failure risk."""
    feats = target_features(targets)
    hist = failure_history(threshold_rows, threshold)
    joined = feats.join(hist, ["chrom", "start_pos", "end_pos"], "left").fillna(0, ["n_reports", "n_failed"])
    bands = joined.groupBy("length_band", "contig_class").agg(
        F.try_divide(F.sum("n_failed").cast("double"), F.sum("n_reports").cast("double")).alias("band_rate"))
    overall = joined.agg(F.try_divide(F.sum("n_failed").cast("double"), F.sum("n_reports").cast("double"))).scalar()
    prior = F.coalesce(F.col("band_rate"), overall, F.lit(0.0))
    k = F.lit(prior_weight)
    return joined.join(bands, ["length_band", "contig_class"], "left").select(
        "ord", "chrom", "start_pos", "end_pos", "length_band", "contig_class", "n_reports", "n_failed",
        prior.alias("prior_risk"),
        ((F.col("n_failed") + k * prior) / (F.col("n_reports") + k)).alias("risk"),
    )
