"""From raw documents to token ids for language-model training.

Each stage of ``STAGES`` takes ``(spark, docs, root)`` and returns a table: what
the next stage works on.  ``root`` is the folder of tables that holds the labels
and the benchmark.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthqc.llm import byte_pairs, decontamination, simhash, suffixes, toxicity
from depthqc.session import scratch_path
from depthqc.sources import read_table

#: The columns of ``documents``, which every stage but the last returns.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the labelled ones finds clean."""
    model = toxicity.learn_toxicity(docs, read_table(spark, root, "labels"), F.lit(True))
    return toxicity.score_toxicity(docs.select(*COLUMNS), model).where("toxicity < 0.5").select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints are at most three bits apart."""
    return simhash.keep_one_of_each(docs.select(*COLUMNS), shingle=3, distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the strings of 400 bytes that start more than once."""
    left = suffixes.remove_repeats(docs.select(*COLUMNS), length=400, keep_text=False, as_text=True)
    return left.withColumn("text", F.col("kept")).withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    found = decontamination.find_leaks(docs.select(*COLUMNS), read_table(spark, root, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, checked to decode to its text."""
    vocabulary = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    digest = F.xxhash64(F.coalesce("text", F.lit("")).cast("binary")).alias("digest")
    encoded = byte_pairs.encode_texts(docs.select("doc_id", "lang", "source", "text", digest), vocabulary, keep_text=False)
    decoded = byte_pairs.decode_ids(encoded.withColumn("token_ids", F.col("ids")), vocabulary, keep_ids=False)
    same = F.assert_true(F.xxhash64("decoded") == F.col("digest"), F.lit("token ids do not decode to their text"))
    return decoded.where(same.isNull()).select("doc_id", "lang", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), F.col("token_ids").alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``; each one's table is written to the shared folder and read again."""
    docs = read_table(spark, root, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
