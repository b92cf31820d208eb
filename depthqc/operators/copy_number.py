"""Deleted and duplicated stretches of exons, from target depth relative to the cohort."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthqc.operators.cohort_depth import relative_depths

#: Copies told apart; the last stands for itself and more.
COPIES = np.arange(4)
USUAL_COPIES = 2

#: What a change of copies between neighbouring targets costs.
CHANGE_COST = 9.0

#: Median distance from the mean of a normal distribution, in standard deviations.
NORMAL_MEDIAN = 0.6745


def cheapest_copies(mean_depth: np.ndarray, usual_depth: np.ndarray, noise: float) -> np.ndarray:
    """Copies of each of a contig's targets, in order, so that misfit and changes cost least in total.

    A target's misfit is its squared distance from the depth that the copies
    predict, in units of its variance.  Two copies are assumed around the contig.
    """
    usual = usual_depth[:, None]
    misfit = ((mean_depth[:, None] - usual * COPIES / USUAL_COPIES) / noise) ** 2 / (2 * usual)
    from_usual = CHANGE_COST * (COPIES != USUAL_COPIES)
    total, before = from_usual + misfit[0], np.empty(misfit.shape, np.int64)
    for k in range(1, len(misfit)):
        best = total.argmin()
        changed = total[best] + CHANGE_COST
        before[k] = np.where(total <= changed, COPIES, best)
        total = np.minimum(total, changed) + misfit[k]
    copies = np.empty(len(misfit), np.int64)
    copies[-1] = (total + from_usual).argmin()
    for k in range(len(misfit) - 1, 0, -1):
        copies[k - 1] = before[k, copies[k]]
    return copies


def _segments(lines: pd.DataFrame) -> pd.DataFrame:
    """Runs of equal copies over one sample's targets on one contig."""
    lines = lines.sort_values(["start_pos", "end_pos"], ignore_index=True)
    copies = cheapest_copies(lines.mean_depth.to_numpy(), lines.usual_depth.to_numpy(), lines.noise[0])
    runs = lines.assign(copies=copies).groupby(np.cumsum(np.diff(copies, prepend=copies[0]) != 0))
    found = runs.agg(sample=("sample", "first"), start_pos=("start_pos", "min"), end_pos=("end_pos", "max"), copies=("copies", "first"),
                     targets=("copies", "size"), mean_depth=("mean_depth", "sum"), usual_depth=("usual_depth", "sum"))
    return found.assign(chrom=lines.chrom[0], ratio=found.mean_depth / found.usual_depth)[
        ["sample", "chrom", "start_pos", "end_pos", "copies", "targets", "ratio"]]


def copy_number_segments(overlaps: DataFrame, targets: DataFrame) -> DataFrame:
    """Per sample, neighbouring targets joined into segments of 0, 1, 2 or 3 and more copies.

    Targets with the same place count once; those that the cohort leads one to
    expect no depth on are left out, and so are samples whose targets mostly
    have exactly the expected depth, which gives no measure of noise.  A task
    holds one sample's targets of one contig, which the panel bounds.
    """
    places = targets.groupBy("chrom", "start_pos", "end_pos").agg(F.min("ord").alias("ord"))
    usual = F.col("expected") * F.col("level")
    lines = relative_depths(overlaps, targets).where("expected > 0").join(places, "ord").select(
        "sample", "chrom", "start_pos", "end_pos", "mean_depth", usual.alias("usual_depth"))
    off = F.abs(F.col("mean_depth") - F.col("usual_depth")) / F.sqrt("usual_depth")
    noise = F.percentile(off, F.lit(0.5)).over(Window.partitionBy("sample")) / NORMAL_MEDIAN
    return lines.withColumn("noise", noise).where("noise > 0").groupBy("sample", "chrom").applyInPandas(
        _segments, "sample string, chrom string, start_pos bigint, end_pos bigint, copies int, targets bigint, ratio double")
