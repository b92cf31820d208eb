"""Views over everything a depth run published: file catalog, label
conflicts, re-runs, batches and trends over time.

These read every file, re-runs included; rows repeated verbatim count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthqc.functions import coverage_status, sample_label, utc_date, week_start
from depthqc.operators.thresholds import coverage_fraction, current_files, file_times

# Label of the pooled control sample sequenced in every batch.
CONTROL_LABEL = "md_CTRLPOOL01"
_MICROS_PER_DAY = 86_400_000_000.0


def _base_fraction(rows: DataFrame) -> list:
    """bases / frac_x30 aggregates over rows with x0 and x30 present."""
    ok = F.col("x0").isNotNull() & F.col("x30").isNotNull()
    return [
        F.coalesce(F.sum(F.when(ok, F.col("x0"))), F.lit(0)).alias("bases"),
        F.sum(F.when(ok, F.col("x30"))).alias("s30"),
    ]


def threshold_file_catalog(rows: DataFrame) -> DataFrame:
    """One row per published file: label, suffix check, rows and time."""
    return file_times(rows).select(
        "file_path", "label",
        F.lower("file_path").endswith(".thresholds.bed.gz").alias("suffix_ok"),
        "n_rows", F.col("file_time").alias("written_at"),
    )


def sample_label_conflicts(rows: DataFrame) -> DataFrame:
    """Labels claimed by several files, or clashing with another label by case."""
    files = file_times(rows)
    winners = current_files(files).select("label", F.col("file_path").alias("chosen_path"))
    per_label = files.groupBy("label").agg(F.sort_array(F.collect_set("file_path")).alias("paths"))
    clashes = (
        per_label.groupBy(F.lower("label").alias("folded"))
        .agg(F.count(F.lit(1)).alias("n_labels"))
    )
    return (
        per_label.join(clashes, F.lower(per_label["label"]) == clashes["folded"], "inner")
        .join(winners, "label", "inner")
        .select("label", "paths", "chosen_path", (F.col("n_labels") > 1).alias("case_clash"))
        .filter((F.size("paths") > 1) | F.col("case_clash"))
    )


def republication_lag(rows: DataFrame) -> DataFrame:
    """Per re-published label: number of files and first-to-last delay in days."""
    return (
        file_times(rows).groupBy("label")
        .agg(F.count(F.lit(1)).alias("files"),
             F.min("file_time").alias("first_at"), F.max("file_time").alias("last_at"))
        .filter(F.col("files") > 1)
        .select("label", "files", "first_at", "last_at",
                ((F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(_MICROS_PER_DAY)).alias("lag_days"))
    )


def control_sample_trend(rows: DataFrame, label: str = CONTROL_LABEL) -> DataFrame:
    """Coverage of every file of one label (the pooled control) over time."""
    own = rows.filter(sample_label("file_path") == F.lit(label)).dropDuplicates()
    per_file = own.groupBy("file_path").agg(
        F.max("written_at").alias("written_at"),
        F.count(F.lit(1)).alias("targets"),
        *_base_fraction(own),
    ).withColumn("frac_x30", coverage_fraction("s30"))
    regions = (
        own.filter(F.col("region").isNotNull())
        .groupBy("file_path", "region")
        .agg(F.when(~F.bool_or(F.col("x30").isNull() | F.col("x0").isNull()),
                    F.sum(F.col("x30") - F.col("x0"))).alias("deficit"))
        .groupBy("file_path").agg(F.count_if(F.col("deficit") < 0).alias("regions_out"))
    )
    order = Window.orderBy("written_at", "file_path")
    return per_file.join(regions, "file_path", "left").select(
        "file_path", "written_at", "targets", "bases", "frac_x30",
        F.coalesce("regions_out", F.lit(0)).alias("regions_out"),
        F.lag("frac_x30").over(order).alias("prev_frac_x30"),
    )


def weekly_coverage_trend(rows: DataFrame) -> DataFrame:
    """Per ISO week (Monday, UTC): files, labels, bases and 30X fraction."""
    distinct = rows.dropDuplicates().withColumn("week_start", week_start("written_at"))
    return (
        distinct.groupBy("week_start")
        .agg(F.count_distinct("file_path").alias("files"),
             F.count_distinct(sample_label("file_path")).alias("labels"),
             *_base_fraction(distinct))
        .select("week_start", "files", "labels", "bases", coverage_fraction("s30").alias("frac_x30"))
    )


def daily_ingest(rows: DataFrame) -> DataFrame:
    """Per UTC day of ``written_at``: distinct files, rows and labels."""
    distinct = rows.dropDuplicates().withColumn("day", utc_date("written_at"))
    return distinct.groupBy("day").agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(sample_label("file_path")).alias("labels"),
    )


def publication_folder(path) -> F.Column:
    """Text before the last '/', or the whole path without one."""
    p = F.col(path) if isinstance(path, str) else path
    return F.when(F.instr(p, "/") > 0, F.regexp_extract(p, r"^(.*)/[^/]*$", 1)).otherwise(p)


def batch_coverage_summary(rows: DataFrame) -> DataFrame:
    """Per publication folder: files, distinct rows, bases, 30X fraction, time span."""
    distinct = rows.dropDuplicates().withColumn("folder", publication_folder("file_path"))
    return (
        distinct.groupBy("folder")
        .agg(F.count_distinct("file_path").alias("files"), F.count(F.lit(1)).alias("rows"),
             *_base_fraction(distinct),
             F.min("written_at").alias("first_at"), F.max("written_at").alias("last_at"))
        .select("folder", "files", "rows", "bases", coverage_fraction("s30").alias("frac_x30"),
                "first_at", "last_at")
    )


def rerun_status_changes(rows: DataFrame, threshold: int = 30) -> DataFrame:
    """Regions whose status differs between a label's last two files."""
    files = file_times(rows)
    latest_first = Window.partitionBy("label").orderBy(F.desc("file_time"), F.desc("file_path"))
    pair = (
        files.withColumn("pos", F.row_number().over(latest_first))
        .filter(F.col("pos") <= 2)
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("label")))
        .filter(F.col("n") == 2)
        .select("file_path", "label", F.when(F.col("pos") == 1, "new").otherwise("old").alias("side"))
    )
    return _status_changes(rows, pair, threshold)


def report_status_changes(rows: DataFrame, old_folder: str, new_folder: str, threshold: int = 30) -> DataFrame:
    """Regions whose status differs between two cohort reports' publications.

    ``old_folder`` and ``new_folder`` are publication folders (see
    ``publication_folder``).  In each, a label's current file is its latest
    one (ties to the greatest path); labels published in both folders are
    compared region by region, as ``rerun_status_changes`` compares files.
    Used to re-validate a cohort after a panel or pipeline change.
    """
    files = file_times(rows).withColumn("folder", publication_folder("file_path"))
    sides = files.filter(F.col("folder").isin(old_folder, new_folder)).withColumn(
        "side", F.when(F.col("folder") == F.lit(new_folder), "new").otherwise("old"))
    latest_first = Window.partitionBy("label", "side").orderBy(F.desc("file_time"), F.desc("file_path"))
    pair = (
        sides.withColumn("pos", F.row_number().over(latest_first))
        .filter(F.col("pos") == 1)
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("label")))
        .filter(F.col("n") == 2)
        .select("file_path", "label", "side")
    )
    return _status_changes(rows, pair, threshold)


def latest_folders(rows: DataFrame, count: int = 2) -> list[str]:
    """The ``count`` publication folders written last (by their latest
    ``written_at``, ties to the greatest name), newest first.

    One row per folder reaches the driver, a handful at most.
    """
    folders = rows.groupBy(publication_folder("file_path").alias("folder")).agg(
        F.max("written_at").alias("folder_time"))
    return [r["folder"] for r in folders.orderBy(F.desc("folder_time"), F.desc("folder")).limit(count).collect()]


def _status_changes(rows: DataFrame, pair: DataFrame, threshold: int) -> DataFrame:
    """Per (label, region) of the ``old`` and ``new`` files named in ``pair``
    (``file_path, label, side``): the rows whose status differs, a region
    present on one side only counting as a change."""
    xt = f"x{threshold}"
    per_region = (
        rows.join(pair, "file_path", "inner")
        .filter(F.col("region").isNotNull())
        .dropDuplicates()
        .groupBy("label", "side", "region")
        .agg(F.when(~F.bool_or(F.col(xt).isNull() | F.col("x0").isNull()),
                    F.sum(F.col(xt) - F.col("x0"))).alias("deficit"))
        .withColumn("status", coverage_status("deficit"))
    )
    old = per_region.filter(F.col("side") == "old").select(
        "label", "region", F.col("status").alias("old_status"), F.col("deficit").alias("old_deficit"),
        F.lit(True).alias("in_old"))
    new = per_region.filter(F.col("side") == "new").select(
        "label", "region", F.col("status").alias("new_status"), F.col("deficit").alias("new_deficit"),
        F.lit(True).alias("in_new"))
    both = old.join(new, ["label", "region"], "full_outer")
    changed = (
        F.col("in_old").isNull() | F.col("in_new").isNull()
        | ~F.col("old_status").eqNullSafe(F.col("new_status"))
    )
    return both.filter(changed).select(
        "label", "region", "old_status", "new_status", "old_deficit", "new_deficit")
