"""Reports from threshold files that depth runs have published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthqc.functions import sample_label
from depthqc.operators import report
from depthqc.operators.manifest import clean_manifest, unlisted_or_empty
from depthqc.operators.thresholds import resolve_current
from depthqc.session import ensure_checkpoint_dir
from depthqc.sources import files


def publish_file_report(spark: SparkSession, manifest_path: str, out_dir: str, report_name: str,
                        thresholds: Sequence[int] = (30,), by: str = "region") -> DataFrame:
    """The coverage report over the files that a manifest lists.

    Writes ``md_report_<report_name>`` below ``out_dir``: the long ``report``,
    which is also returned, the sheets ``classification<t>`` and ``scores<t>``
    for each threshold, their ``cells`` in long form, and ``without_rows``, the
    listed files that hold none.  ``by`` is ``region`` or ``gene_name``.

    Samples come in the order of the list.  The first one with rows gives a
    sheet its keys, and one without rows keeps its column, all empty.  A listed
    file that doesn't exist fails the run; of two files with one label the
    latest counts.
    """
    ensure_checkpoint_dir(spark)
    manifest = clean_manifest(files.read_lines(spark, manifest_path)).checkpoint()
    paths = [row.path for row in manifest.orderBy("ord").collect()]
    rows = files.read_threshold_files(spark, paths, thresholds)
    current = report.with_gene_name(resolve_current(rows))
    files.write_report({"report": report.multi_threshold_summary(current, by, thresholds),
                        "without_rows": unlisted_or_empty(manifest, rows)}, out_dir, report_name)
    folder = f"{out_dir.rstrip('/')}/md_report_{report_name}"
    long = spark.read.parquet(f"{folder}/report")
    samples = manifest.groupBy(sample_label("path").alias("sample")).agg(F.min("ord").alias("place"))
    files.write_report({"cells": report.anchored_long(long, by, ["status", "score"], ["threshold"], samples)}, out_dir, report_name)
    cells, order = spark.read.parquet(f"{folder}/cells"), [row.sample for row in samples.orderBy("place").collect()]
    sheets = {}
    for t in thresholds:
        of_threshold = cells.where(F.col("threshold") == t)
        sheets[f"classification{t}"] = report.wide_sheet(of_threshold, by, "status", samples=order)
        sheets[f"scores{t}"] = report.wide_sheet(of_threshold, by, "score", column_prefix="score_", samples=order)
    files.write_report(sheets, out_dir, report_name)
    return long
