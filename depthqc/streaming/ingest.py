"""Streaming jobs over published threshold rows, alignments and manifests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthqc.functions import sample_label, strip_edges, utc_date
from depthqc.operators import alignments
from depthqc.operators.report import deficit_summary
from depthqc.plans.upsert import ThresholdStore
from depthqc.session import read_if_present
from depthqc.sources.files import write_partitioned

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def table_stream(spark: SparkSession, root: str, name: str, batch_bytes: int = 8_000_000_000) -> DataFrame:
    """A file stream over the parquet files of table ``name`` under ``root``.

    New files dropped into the table's folder arrive as new micro-batches.  A
    backlog comes in batches of about ``batch_bytes``, since each batch opens and
    commits the state of every partition, however few rows it brings.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", batch_bytes)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(root) if _is_single_file(spark, path) else stream.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB on the executors' disks.

    De-duplication remembers every distinct row, which the default provider
    would hold in the executors' heaps.  A restarted query goes on with the
    provider that its checkpoint names.
    """
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.processAllAvailable()
        query.stop()
    return query


# --- Region report kept current ------------------------------------------------

REPORT_SCHEMA = "region string, deficit bigint, size bigint, status string, score string, sample string"


def region_report_stream(rows: DataFrame, folder: str, checkpoint: str, threshold: int = 30,
                         wait: bool = True) -> StreamingQuery:
    """Keep ``<folder>/report`` equal to the region report of all rows so far.

    Each micro-batch is merged into a ``ThresholdStore`` (late rows land in
    their label's raw partition; a newer file replaces the label's current
    rows), then the report partitions of the touched labels are recomputed
    from the current rows and replaced -- retracting a superseded file's
    results.  Both steps are idempotent, so a replayed batch changes nothing.
    """
    spark = rows.sparkSession
    store = ThresholdStore(spark, f"{folder}/store")

    def apply(batch: DataFrame, _batch_id: int) -> None:
        touched = store.merge(batch)
        report = deficit_summary(store.touched_rows(store.current_path, touched), "region", threshold)
        # a label without named regions gets an empty row, which replaces what an older file gave it
        write_partitioned(touched.select("sample").join(report, "sample", "left").checkpoint(), f"{folder}/report")

    query = (rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query, wait)


def read_region_report(spark: SparkSession, folder: str) -> DataFrame:
    return read_if_present(spark, f"{folder}/report", REPORT_SCHEMA).where("region is not null").select(
        "sample", "region", "deficit", "size", "status", "score")


# --- Daily ingest counters --------------------------------------------------------

DAILY_SCHEMA = "files bigint, rows bigint, labels bigint, day date"


def daily_ingest_stream(rows: DataFrame, folder: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Keep ``<folder>/daily`` at per-day distinct files, rows and labels.

    Distinct rows are kept by a streaming de-duplication (its state lives in
    the checkpoint).  Each batch's new rows are written under their day and
    batch id -- rewriting a replayed batch's partition instead of appending
    twice -- and the touched days are recounted.
    """
    spark = rows.sparkSession
    distinct = rows.dropDuplicates()

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.withColumn("day", utc_date("written_at")).withColumn("batch", F.lit(batch_id))
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(f"{folder}/rows"))
        # taken from the files, as the batch itself would go through the de-duplication again
        written = spark.read.parquet(f"{folder}/rows")
        stored = written.join(written.where(F.col("batch") == batch_id).select("day").distinct(), "day", "left_semi")
        daily = stored.groupBy("day").agg(
            F.count_distinct("file_path").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(sample_label("file_path")).alias("labels"),
        ).checkpoint()
        write_partitioned(daily, f"{folder}/daily", by="day")

    with state_on_disk(spark):
        query = (distinct.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    return _run(query, wait)


def read_daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return read_if_present(spark, f"{folder}/daily", DAILY_SCHEMA).select("day", "files", "rows", "labels")


# --- Read record counters -----------------------------------------------------------

def read_counts_stream(reads: DataFrame, folder: str, checkpoint: str, wait: bool = True) -> list[StreamingQuery]:
    """Keep per-sample record counters current while alignments arrive.

    Two de-duplicating streams (whole records; kept fragments by read id)
    write each batch's count deltas under its batch id; the counters are the
    sums of the deltas.  A replayed batch rewrites its own delta.
    """
    distinct = reads.dropDuplicates()
    fragments = reads.filter(alignments.counts_toward_depth()).select("sample", "read_id").dropDuplicates()

    def record_deltas(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("sample").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(alignments.counts_toward_depth()).alias("kept"),
            F.count_if(alignments.has_flag(alignments.DUPLICATE)).alias("duplicates"),
        ).withColumn("batch", F.lit(batch_id))
        write_partitioned(delta, f"{folder}/record_deltas", by="batch")

    def fragment_deltas(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("sample").agg(F.count(F.lit(1)).alias("fragments")).withColumn(
            "batch", F.lit(batch_id))
        write_partitioned(delta, f"{folder}/fragment_deltas", by="batch")

    with state_on_disk(reads.sparkSession):
        queries = [
            distinct.writeStream.foreachBatch(record_deltas)
            .option("checkpointLocation", f"{checkpoint}/records").trigger(availableNow=True).start(),
            fragments.writeStream.foreachBatch(fragment_deltas)
            .option("checkpointLocation", f"{checkpoint}/fragments").trigger(availableNow=True).start(),
        ]
    return [_run(q, wait) for q in queries]


def read_read_counts(spark: SparkSession, folder: str) -> DataFrame:
    records = read_if_present(
        spark, f"{folder}/record_deltas", "sample string, records bigint, kept bigint, duplicates bigint, batch bigint"
    ).groupBy("sample").agg(F.sum("records").alias("records"), F.sum("kept").alias("kept"),
                            F.sum("duplicates").alias("duplicates"))
    frags = read_if_present(
        spark, f"{folder}/fragment_deltas", "sample string, fragments bigint, batch bigint"
    ).groupBy("sample").agg(F.sum("fragments").alias("fragments"))
    return records.join(frags, "sample", "left").select(
        "sample", "records", "kept", "duplicates",
        F.coalesce("fragments", F.lit(0).cast("bigint")).alias("fragments"))


# --- Manifest path list ----------------------------------------------------------------

def manifest_paths_stream(lines: DataFrame, folder: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Keep ``<folder>/paths`` equal to the cleaned manifest of all lines so far.

    A streaming aggregation keeps the smallest line number per trimmed path
    (state: one row per distinct path); every batch rewrites the complete,
    small path list.
    """
    paths = (
        lines.select("ord", strip_edges("line").alias("path")).filter(F.col("path") != "")
        .groupBy("path").agg(F.min("ord").alias("ord"))
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.select("ord", "path").write.mode("overwrite").parquet(f"{folder}/paths")

    query = (paths.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, wait)


def read_manifest_paths(spark: SparkSession, folder: str) -> DataFrame:
    return read_if_present(spark, f"{folder}/paths", "ord bigint, path string")
