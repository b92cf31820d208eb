"""Published threshold counts: labels, file resolution and row hygiene.

A depth run publishes one ``<label>.thresholds.bed.gz`` per sample with a row
per target line and the number of bases at depth >= 0, 1, 10, 20, 30 and 100.
Re-runs publish the same label again from another folder, later.  A report
must use exactly one file per label -- the latest written -- and count rows
repeated verbatim once.

Scale: the per-file times come from one partial aggregation over two columns
(file_path, written_at); the winner table has one row per label, so the join
back to the rows is broadcast by the planner (or by adaptive execution once
the winner stage has run) instead of shuffling the count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthqc.functions import sample_label

# Depth thresholds the depth tool publishes, as column names x<t>.
PUBLISHED_THRESHOLDS: tuple[int, ...] = (0, 1, 10, 20, 30, 100)
COUNT_COLUMNS: tuple[str, ...] = tuple(f"x{t}" for t in PUBLISHED_THRESHOLDS)
ROW_COLUMNS: tuple[str, ...] = (
    "file_path", "chrom", "start_pos", "end_pos", "region", *COUNT_COLUMNS, "written_at",
)


def with_label(rows: DataFrame, name: str = "sample") -> DataFrame:
    """Add the report label of each row's file."""
    return rows.withColumn(name, sample_label("file_path"))


def file_times(rows: DataFrame) -> DataFrame:
    """One row per published file: ``file_path``, ``label``, ``file_time``
    (latest ``written_at``) and ``n_rows`` (rows, repeats included)."""
    return (
        rows.groupBy("file_path")
        .agg(F.max("written_at").alias("file_time"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("label", sample_label("file_path"))
    )


def current_files(files: DataFrame) -> DataFrame:
    """Per label the file with the latest time, ties to the greatest path.

    ``files`` needs ``label``, ``file_path`` and ``file_time``; the result has
    one row per label: ``label``, ``file_path``, ``file_time``.
    """
    best = F.max_by(F.struct("file_path", "file_time"), F.struct("file_time", "file_path"))
    return (
        files.groupBy("label")
        .agg(best.alias("w"))
        .select("label", F.col("w.file_path").alias("file_path"), F.col("w.file_time").alias("file_time"))
    )


def distinct_rows(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Rows identical in every column counted once.

    With ``partition_cols`` the rows are first hash-partitioned by those
    columns, so that a following aggregation on the same keys reuses the
    partitioning instead of shuffling a second time.
    """
    if partition_cols:
        rows = rows.repartition(*partition_cols)
    return rows.dropDuplicates()


def resolve_current(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Rows of each label's current file, verbatim repeats once, with ``sample``.

    This is the input every per-sample report starts from.
    """
    winners = current_files(file_times(rows)).select("file_path", F.col("label").alias("sample"))
    current = rows.join(winners, "file_path", "inner")
    return distinct_rows(current, *partition_cols)


def coverage_fraction(count: str, bases: str = "bases") -> F.Column:
    """``count / bases`` as a double, NULL when there are no bases."""
    return F.try_divide(F.col(count).cast("double"), F.col(bases).cast("double"))
