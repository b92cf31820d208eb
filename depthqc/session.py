"""Session helpers: shared work folders, and pairs of rows of two tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Rows of a task that sorts them, on average.
ROWS_IN_TASK = 400_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must survive executor loss write intermediate tables and
    streaming checkpoints below it.  When the setting is absent, a local
    session (tests, a laptop) gets a fresh temporary folder; a cluster session
    must configure a shared folder, since a machine-local one would be lost
    with its executor.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="depthqc-checkpoints-")
    spark.conf.set(_CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def written_once(rows: DataFrame) -> DataFrame:
    """``rows``, computed now and kept in the shared folder, for results that read them several times."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def deal(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``rows``, about ``n_rows`` of them, shuffled by ``keys`` to tasks that stay small however many there are.

    Adaptive execution joins partitions by their compressed bytes, of which
    rows that look alike have few, so a task could get more than fits in memory.
    """
    spark, tasks = rows.sparkSession, -(-n_rows // ROWS_IN_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    # with fewer partitions than Spark's default, a join on the same keys would shuffle the rows again
    return rows.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def spread(rows: DataFrame, n_rows: int, *keys: str | Column) -> DataFrame:
    """``rows``, about ``n_rows`` of them, ready for ``deal``: if it takes very many tasks, they are shuffled before.

    Spark writes the rows for few tasks straight to files.  For many it first
    holds all rows that a task has read, and those of a scan are often more than
    fit in memory: they go to disk and back.  An even share of all rows fits.
    """
    direct = int(rows.sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return rows.repartition(direct, *keys) if n_rows > direct * ROWS_IN_TASK else rows


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def all_pairs(left: DataFrame, right: DataFrame, key: str, by: Sequence[str] = (), blocks: int = 16) -> DataFrame:
    """Each row of ``left`` with each row of ``right`` that agrees on ``by``.

    For results whose rows are such pairs, like sheets of keys by samples.
    Both sides are dealt over blocks, ``right`` by a hash of ``key``, and each
    block of one side meets every block of the other.  The pairs so come from a
    join on ``blocks ** 2`` keys, spread over as many tasks, with no limit on
    either side's size.
    """
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    rows = left.withColumn("_row", F.pmod(F.xxhash64(*left.columns), F.lit(blocks))).withColumn("_column", every)
    columns = right.withColumn("_column", F.pmod(F.xxhash64(key), F.lit(blocks))).withColumn("_row", every)
    return rows.join(columns, [*by, "_row", "_column"]).drop("_row", "_column")


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet dataset at ``path``, or an empty frame of ``schema`` when no
    dataset was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], schema)
        raise
