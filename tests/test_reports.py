"""Reports on a hand-worked threshold table, and their laws on real tables."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from depthqc import jobs
from depthqc.operators import report
from depthqc.sources import read_table

ROW_SCHEMA = (
    "file_path string, chrom string, start_pos bigint, end_pos bigint, region string, "
    "x0 bigint, x1 bigint, x10 bigint, x20 bigint, x30 bigint, x100 bigint, written_at timestamp"
)
T0 = dt.datetime(2026, 5, 1, 12, 0)
A = "/run/md_A.thresholds.bed.gz"
B = "/run/md_B.thresholds.bed.gz"
# GB.e1 labels two intervals; GM.e1 is corrupt on purpose (x30 > x0); GZ.e1 is
# empty; GC.e1 is missing from the first sample.
ROWS = [
    (A, "chr1", 100, 110, "GA.e1", 10, 10, 10, 10, 10, 0, T0),
    (A, "chr1", 200, 220, "GA.e2", 20, 20, 20, 20, 15, 0, T0),
    (A, "chr2", 50, 60, "GB.e1", 10, 10, 10, 10, 10, 0, T0),
    (A, "chr2", 70, 75, "GB.e1", 5, 5, 5, 5, 5, 0, T0),
    (A, "chr3", 0, 10, "GM.e1", 10, 10, 10, 10, 12, 0, T0),
    (A, "chr3", 20, 30, "GM.e2", 10, 10, 10, 10, 8, 0, T0),
    (A, "chr3", 40, 40, "GZ.e1", 0, 0, 0, 0, 0, 0, T0),
    (A, "chr3", 50, 60, None, 10, 0, 0, 0, 0, 0, T0),
    (A, "chr3", 50, 60, None, 10, 0, 0, 0, 0, 0, T0),
    (B, "chr1", 100, 110, "GA.e1", 10, 10, 6, 4, 0, 0, T0),
    (B, "chr1", 200, 220, "GA.e2", 20, 20, 20, 20, 20, 0, T0),
    (B, "chr4", 0, 8, "GC.e1", 8, 8, 8, 8, 8, 0, T0),
]


def _rows(spark):
    return spark.createDataFrame(ROWS, ROW_SCHEMA)


def test_region_report(spark):
    got = {(r["sample"], r["region"]): (r["deficit"], r["size"], r["status"], r["score"])
           for r in report.region_report(_rows(spark)).collect()}
    assert got[("md_A", "GA.e1")] == (0, 10, "OK", "0/10")
    assert got[("md_A", "GA.e2")] == (-5, 20, "OUT", "-5/20")
    assert got[("md_A", "GB.e1")] == (0, 15, "OK", "0/15")
    assert got[("md_A", "GM.e1")] == (2, 10, None, "2/10")
    assert got[("md_A", "GZ.e1")] == (0, 0, "OK", "0/0")
    assert got[("md_B", "GA.e1")] == (-10, 10, "OUT", "-10/10")
    assert len(got) == 9


def test_gene_report_cancels_opposite_errors(spark):
    got = {(r["threshold"], r["sample"], r["gene_name"]): (r["status"], r["score"])
           for r in report.multi_threshold_gene_report(_rows(spark), (20, 30)).collect()}
    assert got[(30, "md_A", "GM")] == ("OK", "0/20")
    assert got[(20, "md_B", "GA")] == ("OUT", "-6/30")
    assert got[(30, "md_A", "GA")] == ("OUT", "-5/30")


def test_sheet_rows_are_anchor_keys(spark):
    long = report.anchored_long(report.region_report(_rows(spark)), "region", ["status"])
    got = {(r["region"], r["sample"]): r["status"] for r in long.collect()}
    assert ("GC.e1", "md_B") not in got
    assert got[("GB.e1", "md_B")] is None
    assert len(got) == 6 * 2


def test_null_count_poisons_group(spark):
    rows = _rows(spark).withColumn("x30", F.when(F.col("region") == "GA.e2", None).otherwise(F.col("x30")))
    got = {(r["sample"], r["region"]): (r["deficit"], r["size"], r["status"], r["score"])
           for r in report.region_report(rows).collect()}
    assert got[("md_A", "GA.e2")] == (None, None, None, None)


def test_latest_file_wins_per_label(spark):
    rerun = "/rerun/md_B.thresholds.bed.gz"
    later = T0 + dt.timedelta(days=20)
    rows = _rows(spark).unionByName(spark.createDataFrame(
        [(rerun, "chr1", 100, 110, "GA.e1", 10, 10, 10, 10, 10, 0, later)], ROW_SCHEMA))
    got = {(r["sample"], r["region"]) for r in report.region_report(rows).collect()}
    assert ("md_B", "GA.e1") in got and ("md_B", "GA.e2") not in got


def test_gene_deficit_is_sum_of_exon_deficits(spark, sf01):
    regions = jobs.region_coverage_report(spark, sf01).withColumn("gene_name", F.substring_index("region", ".", 1))
    summed = regions.groupBy("sample", "gene_name").agg(
        F.when(~F.bool_or(F.col("deficit").isNull()), F.sum("deficit")).alias("d"))
    genes = jobs.gene_coverage_report(spark, sf01)
    diff = summed.join(genes, ["sample", "gene_name"], "full_outer").filter(~F.col("d").eqNullSafe(F.col("deficit")))
    assert diff.count() == 0


def test_higher_threshold_never_smaller_deficit_on_valid_rows(spark, sf01):
    rows = read_table(spark, sf01, "threshold_counts")
    valid = rows.filter((F.col("x0") >= F.col("x1")) & (F.col("x1") >= F.col("x10")) & (F.col("x10") >= F.col("x20"))
                        & (F.col("x20") >= F.col("x30")) & (F.col("x30") >= F.col("x100")) & (F.col("x100") >= 0))
    rep = report.multi_threshold_gene_report(valid)
    a, b = rep.alias("a"), rep.alias("b")
    pairs = a.join(b, (F.col("a.sample") == F.col("b.sample")) & (F.col("a.gene_name") == F.col("b.gene_name"))
                   & (F.col("a.threshold") < F.col("b.threshold")))
    assert pairs.count() > 0
    assert pairs.filter(F.col("b.deficit") > F.col("a.deficit")).count() == 0


def test_threshold_selection_parses_lists_and_names_missing_counts(spark):
    assert report.parse_thresholds("20, 30") == (20, 30)
    assert report.parse_thresholds(30) == (30,)
    rows = spark.createDataFrame([("S", "chr1", 0, 10, "G.e1", 10, 8, 7)],
                                 "sample string, chrom string, start_pos bigint, end_pos bigint, region string, "
                                 "x0 bigint, x20 bigint, x30 bigint")
    assert report.select_thresholds(rows, "20, 30").columns == [
        "sample", "chrom", "start_pos", "end_pos", "region", "x0", "x20", "x30"]
    with pytest.raises(ValueError, match="x100"):
        report.select_thresholds(rows, (30, 100))
    with pytest.raises(ValueError):
        report.parse_thresholds("30X")
