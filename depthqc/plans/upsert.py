"""A cohort table holding exactly one current threshold file per sample label.

Published files arrive in batches, in any order, re-runs included.  The
store keeps two datasets under its folder:

* ``raw``: every distinct row ever merged -- so an older file arriving late,
  or late rows of any file, are never lost;
* ``current``: per label, the distinct rows of its file with the latest
  ``written_at`` (ties: greatest path).

Both are partitioned by a bucket of labels and by label.  A merge names the
buckets of its labels to the scan, which then opens no other folder, so its cost
follows the batch and not the table.

``merge`` appends only rows not yet in ``raw`` (so re-applying a batch is a
no-op), then recomputes ``current`` for the labels the batch touched and
replaces exactly those partitions.  The result depends only on the union of
the batches, never on their order or boundaries.  Each step's result is
checkpointed to the shared checkpoint folder before it overwrites data it was
computed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthqc.functions import sample_label
from depthqc.operators.thresholds import ROW_COLUMNS, current_files, file_times
from depthqc.session import ensure_checkpoint_dir, read_if_present
from depthqc.sources.files import write_partitioned

#: Buckets that labels are dealt over by a hash.
BUCKETS = 256

ROW_SCHEMA = (
    "file_path string, chrom string, start_pos bigint, end_pos bigint, region string, "
    "x0 bigint, x1 bigint, x10 bigint, x20 bigint, x30 bigint, x100 bigint, written_at timestamp, "
    "bucket int, sample string"
)
OUTPUT_COLUMNS = ("sample", *ROW_COLUMNS)


class ThresholdStore:
    """The persistent cohort table at ``folder`` (see module docstring)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        ensure_checkpoint_dir(spark)

    @property
    def raw_path(self) -> str:
        return f"{self.folder}/raw"

    @property
    def current_path(self) -> str:
        return f"{self.folder}/current"

    def raw(self) -> DataFrame:
        return read_if_present(self.spark, self.raw_path, ROW_SCHEMA)

    def current(self) -> DataFrame:
        return read_if_present(self.spark, self.current_path, ROW_SCHEMA).select(*OUTPUT_COLUMNS)

    def touched_rows(self, path: str, touched: DataFrame) -> DataFrame:
        """Stored rows of the labels ``touched``, from their buckets alone."""
        buckets = [row.bucket for row in touched.select("bucket").distinct().collect()]
        stored = read_if_present(self.spark, path, ROW_SCHEMA).where(F.col("bucket").isin(buckets))
        return stored.join(touched, ["bucket", "sample"], "left_semi")

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a batch of threshold rows; returns the labels it touched."""
        def with_label(rows: DataFrame) -> DataFrame:
            labelled = rows.withColumn("sample", sample_label("file_path"))
            return labelled.withColumn("bucket", F.pmod(F.xxhash64("sample"), F.lit(BUCKETS)).cast("int"))

        rows = with_label(batch.select(*ROW_COLUMNS).dropDuplicates())
        # the labels come from the paths alone, so that whole rows are compared only once
        touched = with_label(batch.select("file_path")).select("bucket", "sample").distinct().checkpoint()
        known = self.touched_rows(self.raw_path, touched)
        same = [rows[c].eqNullSafe(known[c]) for c in ROW_COLUMNS]
        cond = same[0]
        for c in same[1:]:
            cond = cond & c
        fresh = rows.join(known, cond, "left_anti").checkpoint()
        fresh.write.mode("append").partitionBy("bucket", "sample").parquet(self.raw_path)

        label_rows = self.touched_rows(self.raw_path, touched)
        winners = current_files(file_times(label_rows.drop("sample"))).select(
            "file_path", F.col("label").alias("sample"))
        current = label_rows.join(winners, ["file_path", "sample"], "left_semi").dropDuplicates().checkpoint()
        write_partitioned(current, self.current_path, ["bucket", "sample"])
        return touched


def merge_batches(spark: SparkSession, folder: str, batches: list[DataFrame]) -> DataFrame:
    """Merge batches in the given order and return the current table."""
    store = ThresholdStore(spark, folder)
    for batch in batches:
        store.merge(batch)
    return store.current()
