"""Token counts of a corpus for every context limit, from an exact histogram of lengths.

Documents are encoded and counted by their length in tokens.  Sums over the
rows of that histogram from some length on then answer, for any context limit,
how many tokens a corpus has, how many are left when longer documents are cut,
and how many documents fit.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthqc.llm.byte_pairs import SPLIT_PATTERN, PieceEncoder
from depthqc.llm.texts import text_list, with_text_columns
from depthqc.session import ensure_checkpoint_dir

#: Neighbouring lengths that are summed in one group before the groups are.
GROUPED_LENGTHS = 1024


def token_lengths(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens bigint``, the encoded length of each whole text; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary

    def make():
        encoder, split = PieceEncoder(shared.value), regex.compile(pattern).findall
        return lambda column: [pa.array([len(x) // 4 for x in encoder.texts(text_list(column), split)], pa.int64())]

    return with_text_columns(docs, make, "n_tokens bigint", keep_text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What a context limit of each occurring ``n_tokens`` means for the corpus, one row per length.

    ``documents`` have just that length; ``longer`` documents would be cut;
    ``tokens_kept`` of all ``tokens`` are left when they are; ``share_within``
    is the share of documents that fit, so that the first length whose share
    reaches q is the q-quantile.  Rows without a length are left out.
    """
    ensure_checkpoint_dir(lengths.sparkSession)
    counted = lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")).checkpoint()  # read twice below
    counted = counted.withColumn("part", F.floor(F.col("n_tokens") / GROUPED_LENGTHS)).withColumn("sum", F.col("n_tokens") * F.col("documents"))
    parts = counted.groupBy("part").agg(F.sum("documents").alias("part_documents"), F.sum("sum").alias("part_tokens"))
    above = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    parts = parts.select(
        "part", F.coalesce(F.sum("part_documents").over(above), F.lit(0)).alias("above_documents"),
        F.coalesce(F.sum("part_tokens").over(above), F.lit(0)).alias("above_tokens"),
        F.sum("part_documents").over(everything).alias("all_documents"), F.sum("part_tokens").over(everything).alias("tokens"))
    longer = Window.partitionBy("part").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = counted.join(parts, "part").withColumns({
        "longer": F.col("above_documents") + F.coalesce(F.sum("documents").over(longer), F.lit(0)),
        "longer_tokens": F.col("above_tokens") + F.coalesce(F.sum("sum").over(longer), F.lit(0)),
    })
    return summed.select(
        "n_tokens", "documents", "longer", "tokens",
        (F.col("tokens") - F.col("longer_tokens") + F.col("longer") * F.col("n_tokens")).alias("tokens_kept"),
        (1 - F.col("longer") / F.col("all_documents")).alias("share_within"))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``(context_limit, longer, tokens, tokens_kept)`` for any context limits, occurring lengths or not.

    A limit below the shortest document cuts all of them.  An empty corpus has no rows.
    """
    asked = F.explode(F.lit(sorted({int(x) for x in limits})).cast("array<bigint>"))
    fits = F.col("n_tokens") <= F.col("context_limit")
    return histogram.withColumn("context_limit", asked).groupBy("context_limit").agg(
        F.coalesce(F.sum(F.when(~fits, F.col("documents"))), F.lit(0)).alias("longer"), F.max("tokens").alias("tokens"),
        F.sum(F.least("n_tokens", "context_limit") * F.col("documents")).alias("tokens_kept"))


def quantile_lengths(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """``(share, n_tokens)``: the least length within which that share of the documents lies."""
    return histogram.agg(*(F.min(F.when(F.col("share_within") >= x, F.col("n_tokens"))).alias(f"q{k}") for k, x in enumerate(shares))).select(
        F.explode(F.array(*(F.struct(F.lit(float(x)).alias("share"), F.col(f"q{k}").alias("n_tokens")) for k, x in enumerate(shares)))).alias("q")).select("q.*")
