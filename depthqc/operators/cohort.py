"""Cohort views of the coverage report: per-sample quality lines, recurrent
failures, outliers and the exons behind failing genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthqc.operators.report import deficit_summary, with_gene_name
from depthqc.operators.thresholds import coverage_fraction, resolve_current

# Robust z-score: MAD scale factor for a normal distribution, and the cut-off.
MAD_SCALE = 1.4826
OUTLIER_Z = 3.5


def sample_qc_summary(threshold_rows: DataFrame) -> DataFrame:
    """One quality line per reported sample.

    ``targets`` counts resolved rows (unnamed ones too); rows missing any of
    x0, x20, x30, x100 are counted in ``null_rows`` and left out of ``bases``
    and the fractions; ``regions_ok`` / ``regions_out`` come from the 30X
    region report of the same resolved rows.
    """
    resolved = resolve_current(threshold_rows, "sample", "region")
    complete = F.col("x0").isNotNull() & F.col("x20").isNotNull() & F.col("x30").isNotNull() & F.col("x100").isNotNull()
    lines = resolved.groupBy("sample").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_if(~complete).alias("null_rows"),
        F.coalesce(F.sum(F.when(complete, F.col("x0"))), F.lit(0)).alias("bases"),
        F.sum(F.when(complete, F.col("x20"))).alias("s20"),
        F.sum(F.when(complete, F.col("x30"))).alias("s30"),
        F.sum(F.when(complete, F.col("x100"))).alias("s100"),
    )
    regions = deficit_summary(resolved, "region", 30).groupBy("sample").agg(
        F.count_if(F.col("status") == "OK").alias("regions_ok"),
        F.count_if(F.col("status") == "OUT").alias("regions_out"),
    )
    return lines.join(regions, "sample", "left").select(
        "sample", "targets", "null_rows", "bases",
        coverage_fraction("s20").alias("frac_x20"),
        coverage_fraction("s30").alias("frac_x30"),
        coverage_fraction("s100").alias("frac_x100"),
        F.coalesce("regions_ok", F.lit(0)).alias("regions_ok"),
        F.coalesce("regions_out", F.lit(0)).alias("regions_out"),
    )


def _failure_counts(report: DataFrame, key: str) -> DataFrame:
    return report.groupBy(key).agg(
        F.count("status").alias("samples"),
        F.count_if(F.col("status") == "OUT").alias("out_samples"),
        F.coalesce(F.sum("deficit"), F.lit(0)).cast("bigint").alias("total_deficit"),
        F.min(F.when(F.col("deficit") < 0, F.struct("deficit", "sample"))).alias("worst"),
    ).withColumn("out_fraction", F.try_divide(F.col("out_samples").cast("double"), F.col("samples").cast("double")))


def recurrent_failing_regions(region_report: DataFrame) -> DataFrame:
    """Per region: samples with a status, how many fail, the summed deficit and
    the worst sample (lowest deficit, ties to the bytewise-smallest sample)."""
    return _failure_counts(region_report, "region").select(
        "region", "samples", "out_samples", "out_fraction", "total_deficit",
        F.col("worst.sample").alias("worst_sample"),
    )


def recurrent_failing_genes(gene_report: DataFrame) -> DataFrame:
    """Per gene: failure counts and a dense rank by failing fraction.

    The rank is a window over the gene table, which is bounded by the number
    of annotated genes rather than by the number of samples or reads.
    """
    ranked = Window.orderBy(F.col("out_fraction").desc_nulls_last())
    return _failure_counts(gene_report, "gene_name").select(
        "gene_name", "samples", "out_samples", "out_fraction", "total_deficit",
        F.dense_rank().over(ranked).cast("int").alias("rank"),
    )


def sample_coverage_outliers(qc_summary: DataFrame) -> DataFrame:
    """Robust z-score of each sample's 30X fraction against the cohort median."""
    frac = qc_summary.filter(F.col("frac_x30").isNotNull()).select("sample", "frac_x30")
    centre = frac.agg(F.median("frac_x30").alias("m"))
    m = centre.select("m").scalar()
    mad = frac.select(F.abs(F.col("frac_x30") - m).alias("dev")).agg(F.median("dev")).scalar()
    z = F.try_divide(F.col("frac_x30") - m, F.lit(MAD_SCALE) * mad)
    z = F.when(mad != 0, z)
    return frac.select(
        "sample", "frac_x30", z.alias("robust_z"),
    ).withColumn("outlier", F.coalesce(F.abs(F.col("robust_z")) > OUTLIER_Z, F.lit(False)))


def failing_exons_by_gene(region_report: DataFrame) -> DataFrame:
    """Per sample and failing gene, the failing exons and their missing bases."""
    genes = with_gene_name(region_report)
    failing = F.col("status") == "OUT"
    return (
        genes.groupBy("sample", "gene_name")
        .agg(
            F.when(~F.bool_or(F.col("deficit").isNull()), F.sum("deficit")).alias("gene_deficit"),
            F.sort_array(F.collect_set(F.when(failing, F.col("region")))).alias("failing_regions"),
            (-F.coalesce(F.sum(F.when(failing, F.col("deficit"))), F.lit(0))).cast("bigint").alias("missing_bases"),
        )
        .filter(F.col("gene_deficit") < 0)
        .select("sample", "gene_name", "gene_deficit", "failing_regions",
                F.size("failing_regions").cast("int").alias("n_failing"), "missing_bases")
    )


def uncovered_targets(threshold_rows: DataFrame) -> DataFrame:
    """Resolved rows of positive size with no base read at all."""
    resolved = resolve_current(threshold_rows)
    return resolved.filter((F.col("x0") > 0) & (F.col("x1") == 0)).select(
        "sample", "chrom", "start_pos", "end_pos", "region")
