"""Packing of token streams into sequences of one length, without padding but in the last one.

All documents stand in a row and the row is cut every ``size`` tokens.  Tokens
are counted twice: within each partition while its texts are encoded, and over
the partitions' totals.  Both sums together give the place of every document,
so no task sees more than its own partition.  A piece records where it lies in
its document and in its sequence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from depthqc.llm.texts import bytes_list, free_name
from depthqc.session import scratch_path

#: Words whose ids a process remembers (it starts afresh when they are more), words that are encoded as one
#: text, and bytes of text that are split at a time (a longer text goes alone).
REMEMBERED_WORDS, JOINED_WORDS, SPLIT_BYTES = 1_500_000, 200, 4_000_000

#: Tokens that are cut at a time (a longer document goes alone).
CUT_TOKENS = 4_000_000

_PUNCTUATION = b".,;:!?&*$#%"

#: Letters that stay one letter each in lower case.
_LATIN = re.compile("[A-Za-z\u00c0-\u012f\u0131-\u024f]+").fullmatch


class WordTokens:
    """Token ids of texts by a tokenizer that drops white space and marks the last token of a word.

    Words are encoded once while they are remembered.  A word that ends in a
    Latin letter or a digit and punctuation is encoded as these two parts, which
    such a tokenizer never joins.  Words of Latin letters alone are encoded many
    at a time and told apart by their last tokens.
    """

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True  # their names are ordinary text
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]
        self.is_last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_last[ends] = True
        self.known: dict[bytes, bytes] = {}

    def _stem(self, word: bytes) -> bytes:
        """The part of a word that is encoded apart from the punctuation behind it."""
        stem = word.rstrip(_PUNCTUATION)
        if len(stem) == len(word) or stem[-1:].isalnum():
            return stem
        last = stem[-2:].decode(errors="ignore")[-1:]
        return stem if last and _LATIN(last) else word

    def learn(self, words: set[bytes]) -> None:
        known, stem_of = self.known, self._stem
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        missing = list(words.difference(known))
        lower = [x.lower() if x.isascii() else x for x in missing]
        stems = list(map(stem_of, lower))
        tails = [x[len(y) :] for x, y in zip(lower, stems)]
        plain, others = [], []
        for x in {*stems, *tails}.difference(known):
            (plain if _LATIN(text := x.decode()) else others).append((x, text))
        for k in range(0, len(plain), JOINED_WORDS):
            some = plain[k : k + JOINED_WORDS]
            ids = np.array(self._ids([" ".join([x for _, x in some])])[0], "<u4")
            packed, ends = ids.tobytes(), (4 * (np.flatnonzero(self.is_last[ids]) + 1)).tolist()
            known.update([(x, packed[i:j]) for (x, _), i, j in zip(some, [0, *ends], ends)])
        known.update((x, np.array(ids, "<u4").tobytes()) for (x, _), ids in zip(others, self._ids([x for _, x in others])))
        known.update([(x, known[y] + known[z]) for x, y, z in zip(missing, stems, tails)])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as unsigned little-endian 32-bit numbers."""
        found, held, size = [], [], 0
        for k, text in enumerate(texts):
            held.append(text.split())
            size += len(text)
            if size >= SPLIT_BYTES or k + 1 == len(texts):
                self.learn(set().union(*held))
                found += [b"".join(map(self.known.__getitem__, words)) for words in held]
                held, size = [], 0
        return found


@lru_cache(1)
def word_tokens(description: str) -> WordTokens:
    """The tokenizer that a JSON text describes, with what it remembers from earlier tasks of this process."""
    return WordTokens(description)


def pack_documents(docs: DataFrame, tokens: Callable[[], Callable[[list[bytes]], list[bytes]]], end_id: int, size: int = 2048) -> DataFrame:
    """Pieces of ``docs`` that fill sequences of ``size`` tokens, with all columns of ``docs`` but ``text``.

    ``tokens`` runs once per task and returns a function from texts to their ids,
    packed as little-endian 32-bit numbers; ``end_id`` follows each document.
    A null text counts as empty, so its document is its end alone.  For each
    piece, ``start`` is its place in the document, ``length`` its number of
    tokens, ``tokens`` their ids, packed as above, ``doc_tokens`` those of the
    document, ``sequence_id`` its sequence and ``offset`` its place there.  Every
    sequence is full except the last.  Columns of ``docs`` with such a name are
    replaced.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "packing") + "/encoded"
    new = StructType.fromDDL("start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint")
    docs = docs.drop(*(x for x in new.names))
    part, before, ids = (free_name(docs, x) for x in ("part", "before", "ids"))
    at = [x.lower() for x in docs.columns].index("text")
    rest = [x for k, x in enumerate(docs.schema) if k != at]
    encoded = StructType(rest + StructType.fromDDL(f"`{part}` int, `{before}` bigint, `{ids}` binary").fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total, compute = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            compute = compute or tokens()
            end = np.array([end_id], "<u4").tobytes()
            found = [x + end for x in compute(bytes_list(batch.column(at)))]
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            sums = total + np.cumsum(sizes)
            total = int(sums[-1])
            yield pa.RecordBatch.from_arrays(
                [*(x for k, x in enumerate(batch.columns) if k != at), pa.array(np.full(len(found), number, np.int32)), pa.array(sums - sizes), pa.array(found, pa.binary())],
                names=encoded.names)

    docs.mapInArrow(encode, encoded).write.option("compression", "zstd").parquet(path)
    written = spark.read.parquet(path)
    # one row for each partition that was encoded, so both are small
    totals = written.groupBy(part).agg(F.max(F.col(before) + F.octet_length(ids) / 4).cast("bigint").alias("total"))
    first = totals.select(part, (F.sum("total").over(Window.orderBy(part)) - F.col("total")).alias("first"))
    placed = written.join(F.broadcast(first), part).withColumn(before, F.col(before) + F.col("first")).select(*(x.name for x in rest), before, ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(len(rest) + 1)).to_numpy().astype(np.int64) // 4
            begins = batch.column(len(rest)).to_numpy()
            groups = np.flatnonzero(np.diff(np.cumsum(sizes) // CUT_TOKENS, prepend=-1))
            for lo, hi in zip(groups, [*groups[1:], batch.num_rows]):
                begin, length = begins[lo:hi], sizes[lo:hi]
                pieces = (begin + length - 1) // size - begin // size + 1
                row = np.repeat(np.arange(lo, hi), pieces)
                sequence = begins[row] // size + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.maximum(sequence * size - begins[row], 0)
                stop = np.minimum((sequence + 1) * size - begins[row], sizes[row])
                data = batch.column(len(rest) + 1).slice(lo, hi - lo).to_pylist()
                told = [data[k][i:j] for k, i, j in zip((row - lo).tolist(), (4 * start).tolist(), (4 * stop).tolist())]
                yield pa.RecordBatch.from_arrays([
                    *(x.take(pa.array(row)) for x in batch.columns[: len(rest)]), pa.array(start), pa.array(stop - start), pa.array(told, pa.binary()),
                    pa.array(sizes[row]), pa.array(sequence), pa.array(begins[row] + start - sequence * size)], names=[x.name for x in rest] + new.names)

    return placed.mapInArrow(cut, StructType(rest + new.fields))
