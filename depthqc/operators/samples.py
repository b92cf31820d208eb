"""Sequencing submissions: sample ids from CRAM paths, batch intake and
whether each submitted sample really finished."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthqc.functions import cram_sample_id, sample_label, strip_edges

# Prefix the depth run gives every sample's report label.
LABEL_PREFIX = "md_"


def cram_sample_ids(sheet: DataFrame) -> DataFrame:
    """One row per distinct CRAM path with its sample id and first submission;
    ``shared_id`` marks paths whose id another path also yields."""
    first = F.min_by(F.col("batch_id"), F.struct("submitted_at", "ord"))
    per_path = sheet.groupBy("cram_path").agg(
        first.alias("batch_id"),
        F.min("submitted_at").alias("first_submitted"),
        F.count(F.lit(1)).alias("submissions"),
    ).withColumn("sample_id", cram_sample_id("cram_path"))
    shared = per_path.groupBy("sample_id").agg((F.count(F.lit(1)) > 1).alias("shared_id"))
    return per_path.join(shared, "sample_id", "inner").select(
        "cram_path", "sample_id", "batch_id", "first_submitted", "submissions", "shared_id")


def batch_intake_summary(sheet: DataFrame) -> DataFrame:
    """Per batch: submissions, files, samples, resubmitted files, samples split
    over several files, and the submission time span."""
    per_path = sheet.groupBy("batch_id", "cram_path").agg(F.count(F.lit(1)).alias("n"))
    per_sample = (
        per_path.withColumn("sample_id", cram_sample_id("cram_path"))
        .groupBy("batch_id", "sample_id").agg(F.count(F.lit(1)).alias("paths"))
    )
    paths = per_path.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("n") > 1).alias("resubmitted"))
    samples = per_sample.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("paths") > 1).alias("split_samples"))
    span = sheet.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at"))
    return span.join(paths, "batch_id").join(samples, "batch_id").select(
        "batch_id", "submissions", "files", "samples", "resubmitted", "split_samples", "first_at", "last_at")


def run_completion_check(sheet: DataFrame, reads: DataFrame, threshold_rows: DataFrame,
                         manifest_lines: DataFrame) -> DataFrame:
    """Per submitted sample id: reads present, threshold file published,
    listed in the manifest, and all three."""
    ids = sheet.select(cram_sample_id("cram_path").alias("sample_id")).groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("submissions"))
    with_reads = reads.select(F.col("sample").alias("sample_id")).distinct().withColumn("has_reads", F.lit(True))
    published = threshold_rows.select(sample_label("file_path").alias("label")).distinct().withColumn(
        "published", F.lit(True))
    listed = (
        manifest_lines.select(strip_edges("line").alias("path")).filter(F.col("path") != "")
        .select(sample_label("path").alias("label")).distinct().withColumn("listed", F.lit(True))
    )
    label = F.concat(F.lit(LABEL_PREFIX), F.col("sample_id"))
    out = (
        ids.withColumn("label", label)
        .join(with_reads, "sample_id", "left")
        .join(published, "label", "left")
        .join(listed, "label", "left")
    )
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_reads", "published", "listed")]
    return out.select("sample_id", "submissions", *flags).withColumn(
        "complete", F.col("has_reads") & F.col("published") & F.col("listed"))
