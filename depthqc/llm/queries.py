"""Each text operator over the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthqc.llm import (
    additive_quality, byte_pairs, decontamination, language_filters, packing, quality_limits, recurrent_model, simhash, suffixes, token_lengths, toxicity,
)
from depthqc.llm.texts import fold
from depthqc.sources import read_table


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the first document of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, root: str, ranks: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes that they decode to.

    ``ranks`` is a file of the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], ranks))
    encoded = byte_pairs.encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary, keep_text=False)
    digested = encoded.select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"))
    return byte_pairs.decode_ids(digested, vocabulary, keep_ids=False).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that the corpus repeats."""
    left = suffixes.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"), length=400, keep_text=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """A row for each document and benchmark item that it holds."""
    found = decontamination.find_leaks(
        read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"), keep_text=False)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learned from the labels of four documents in five, with its offending sentences."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, read_table(spark, root, "labels"), fold("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(docs, model, keep_text=False)
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending")


def context_limits(spark: SparkSession, root: str, ranks: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """For a context limit of each occurring length: documents that fit, and tokens left when longer ones are cut."""
    vocabulary = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], ranks))
    docs = read_table(spark, root, "documents").select("text")
    return token_lengths.length_histogram(token_lengths.token_lengths(docs, vocabulary, keep_text=False))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log-likelihood under a recurrent model and under word counts, learned from four documents in five."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 1
    scored = recurrent_model.score_documents(docs, docs.where(~held_out), keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality, learned from the labels of four documents in five."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = additive_quality.learn_quality(docs, read_table(spark, root, "labels"), fold("doc_id", 5) != 0)
    scored = additive_quality.score_quality(docs, model, keep_text=False)
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from the texts and languages of two documents in three."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    known = language_filters.learn_languages(docs.where(~held_out))
    found = language_filters.identify_languages(docs.select("doc_id", "text"), known, keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The writing figures of each document and whether it keeps to what is usual for its source and language."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return quality_limits.apply_quality_rules(docs, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source", "n_lines")


def packed_sequences(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 1) -> DataFrame:
    """The pieces of documents that fill training sequences of 2,048 tokens, with a checksum of each piece's ids.

    ``tokenizer`` is a file of the folder that ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        description = spark.sparkContext.broadcast(file.read())  # as large as the vocabulary
    pieces = packing.pack_documents(
        read_table(spark, root, "documents").select("doc_id", "text"), lambda: packing.word_tokens(description.value).encode, end_id, 2048)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
