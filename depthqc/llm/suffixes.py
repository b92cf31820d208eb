"""Removal of long strings that a corpus repeats, exact to the byte.

Suffix arrays find the repeats, but only over text that may hold one.  Each
place where a string of the given length could start picks the least hash among
the shorter strings ("cores") inside it, so equal strings pick the same core at
the same distance.  Starts that picked one core form a stretch.  Equal stretches
repeat as a whole.  Different stretches around an equal core, which is how the
edges of repeated text look, are compared by suffix arrays, built by two-stage
sorting: suffixes smaller than their successors are sorted directly, the others
are induced from them by scans of the first-byte buckets, and neighbours with a
common prefix of the full length are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthqc.llm.texts import bytes_list, free_name, in_parts, with_text_columns
from depthqc.session import ensure_checkpoint_dir

#: Stretches around one core that a suffix array takes at most; more are dealt over several.
STRETCHES = 128

#: Bytes of text that are hashed, in some 90 times their memory, and bytes of stretches that are sorted, at a time (longer ones go alone).
HASHED_BYTES, SORTED_BYTES = 250_000, 400_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class StretchFinder:
    """The stretches of texts: first and last start, core and hash of each."""

    def __init__(self, length: int):
        self.length, self.window = length, length // 2
        self.core = length - self.window + 1
        self.values = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            for name, base in (("powers", _MULTIPLIER), ("inverse", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def find(self, texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        """``(text, first, last, core, stretch)`` arrays over all texts, places counted within a text."""
        sizes = np.array([len(x) for x in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        n, w = len(data), self.window
        none = np.empty(0, np.int64)
        if n < self.length:
            return none, none, none, none, none
        self._grow(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:n], out=sums[1:])
        m = n - self.core + 1
        cores = _mixed((sums[self.core :] - sums[:m]) * self.inverse[:m])
        # the least of each window: from the minima before and after the edges of blocks as wide as a window
        ranked = np.full(-(-m // w) * w, np.iinfo(np.int64).max)
        ranked[:m] = (cores >> np.uint64(33) << np.uint64(32)).view(np.int64) | np.arange(m)
        blocks = ranked.reshape(-1, w)
        upto = np.minimum.accumulate(blocks, axis=1).ravel()
        onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        ends = np.cumsum(sizes)
        starts = np.arange(n - self.length + 1)
        text = np.repeat(np.arange(len(texts)), sizes)[: len(starts)]
        inside = starts + self.length <= ends[text]
        picked = (np.minimum(onward[: len(starts)], upto[w - 1 : w - 1 + len(starts)]) & 0xFFFFFFFF)[inside]
        starts, text = starts[inside], text[inside]
        if not len(starts):
            return none, none, none, none, none
        new = np.flatnonzero((np.diff(picked, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
        first, last, core = starts[new], starts[np.append(new[1:], len(starts)) - 1], picked[new]
        text = text[new]
        stop = last + self.length
        whole = (sums[stop] - sums[first]) * self.inverse[first]
        place = ((core - first) << 32 | (last - first)).view(np.uint64)
        whole = _mixed(whole + _mixed(place + np.uint64(1)))
        begin = (ends - sizes)[text]
        return text, first - begin, last - begin, cores[core].view(np.int64), whole.view(np.int64)


def suffix_array(data: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of the texts in ``data``, in order of their first ``depth`` bytes at least.

    ``data`` holds texts one after another and ``ends`` the place behind each
    one's last byte; a suffix stops at the end of its text, and a text's end
    sorts before every byte.
    """
    n = len(data)
    last = np.zeros(n, bool)
    last[ends - 1] = True
    # a suffix is smaller than its successor if the next different byte is larger; a text's last one is not
    changes = np.append(data[1:] != data[:-1], True) | last
    at = np.flatnonzero(changes)
    rises = np.append(data[1:] > data[:-1], False) & ~last
    smaller = np.repeat(rises[at], np.diff(at, prepend=-1))
    direct = np.flatnonzero(smaller)
    stop = ends[np.searchsorted(ends, direct, "right")]
    raw = data.tobytes()
    keys = [raw[i:j] for i, j in zip(direct.tolist(), np.minimum(direct + depth, stop).tolist())]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    del keys
    by_byte = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    single = np.flatnonzero(last)
    for byte, places in zip(*_by_byte(data, single)):
        induced[byte].append(places)
    first_of_text = np.zeros(n + 1, bool)
    first_of_text[np.append(0, ends)] = True

    order = []
    for byte in range(256):
        waves, k = induced[byte], 0
        while k < len(waves):  # a run of this byte brings its own predecessors in, one step at a time
            wave = waves[k]
            order.append(wave)
            k += 1
            before = wave[~first_of_text[wave]] - 1
            for value, places in zip(*_by_byte(data, before[~smaller[before]])):
                induced[value].append(places)
        sorted_here = direct[by_byte[byte] : by_byte[byte + 1]]
        order.append(sorted_here)
        before = sorted_here[~first_of_text[sorted_here]] - 1
        for value, places in zip(*_by_byte(data, before[~smaller[before]])):
            induced[value].append(places)
    return np.concatenate(order)


def _by_byte(data: np.ndarray, places: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """Places split by their byte, each part in the given order."""
    if not len(places):
        return [], []
    values = data[places]
    places = places[np.argsort(values, kind="stable")]
    found, first = np.unique(data[places], return_index=True)
    return found.tolist(), np.split(places, first[1:])


def repeated_starts(texts: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (over the joined texts) where a string of ``length`` bytes starts, by equal strings.

    Returns the places, the number of the string that starts at each, and how
    often each string starts.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(x) for x in texts])
    order = suffix_array(data, ends, length)
    order = order[order + length <= ends[np.searchsorted(ends, order, "right")]]
    if not len(order):
        return order, order, order
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    same = np.zeros(len(order), bool)
    for word in range(0, length, 16):  # common prefix with the suffix before, until it ends
        rest = np.arange(1, len(order)) if not word else rest
        part = slice(word, min(word + 16, length))
        rest = rest[(strings[order[rest], part] == strings[order[rest - 1], part]).all(axis=1)]
    same[rest] = True
    string = np.cumsum(~same) - 1
    return order, string, np.bincount(string)


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """``(text, place, bytes)`` lists of bounded size; pieces of a long text overlap by one string less a byte.

    Where a long text is cut, its stretches differ from those of an equal text
    that is not, so they are compared by suffix arrays like other edges."""
    held, size = [], 0
    for k, text in enumerate(texts):
        for begin in range(0, max(1, len(text) - length + 1), HASHED_BYTES):
            held.append((k, begin, text[begin : begin + HASHED_BYTES + length - 1]))
            size += len(held[-1][2])
            if size >= HASHED_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


_COMPARED = "core bigint, stretch bigint, start int, low bigint, high bigint, times int, mine boolean"


def _compare(length: int):
    """Strings of the stretches of each part; ``times`` 2 or more: repeated within the part."""

    def strings(core: tuple, part: tuple, stretch: tuple, alone: tuple, split: tuple, texts: tuple[bytes, ...]) -> pa.RecordBatch:
        places, string, count = repeated_starts(texts, length)
        ends = np.cumsum([len(x) for x in texts])
        text = np.searchsorted(ends, places, "right")
        start = places - (ends - [len(x) for x in texts])[text]
        times = count[string]
        first = np.append(True, string[1:] != string[:-1]) if len(string) else np.empty(0, bool)
        several = np.array(split, bool)[text]
        single = np.array(alone, bool)[text]
        # a string is told once to the other parts, and each repeated start of a text that occurs once is told
        told = np.flatnonzero(several & first | single & (times > 1))
        names = np.zeros((len(told), 2), np.uint64)
        data = b"".join(texts)
        for k in np.flatnonzero((several & first)[told]).tolist():
            i = int(places[told[k]])
            digest = xxhash.xxh3_128_intdigest(data[i : i + length])
            names[k] = digest & (1 << 64) - 1, digest >> 64
        names = names.view(np.int64)
        shared = (several & first)[told]
        at = text[told]
        return pa.RecordBatch.from_arrays([
            pa.array(np.array(core, np.int64)[at]), pa.array(np.array(stretch, np.int64)[at]), pa.array(start[told].astype(np.int32)),
            pa.array(names[:, 0], mask=~shared), pa.array(names[:, 1], mask=~shared),
            pa.array(times[told].astype(np.int32)), pa.array(single[told]),
        ], names=["core", "stretch", "start", "low", "high", "times", "mine"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by core, part and stretch; a part's rows stay together."""
        held: list[tuple] = []
        size, part, last = 0, None, None
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(6))):
                if row[:3] == last:  # a repeated row has its text cut twice
                    continue
                last = row[:3]
                if row[:2] != part and size >= SORTED_BYTES:
                    yield strings(*zip(*held))
                    held, size = [], 0
                part = row[:2]
                held.append(row)
                size += len(row[5])
        if held:
            yield strings(*zip(*held))

    return run


def find_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(id, text_hash, starts)``: the stretches of places where a repeated string starts.

    ``starts`` is an array of ``(first, last)`` byte places, and ``id`` a struct
    that holds the ``doc_id``: it equals another one also where that is null, so
    rows grouped by it can be joined by it where they are.  Only documents with
    such a place have a row.  ``docs`` needs ``doc_id``, ``text_hash`` and ``text``.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = StretchFinder(length)
        for batch in in_parts(batches, 2):
            for pieces in _pieces(bytes_list(batch.column(2)), length):
                row, begin, parts = zip(*pieces)
                text, first, last, core, stretch = finder.find(parts)
                at, begin = pa.array(np.array(row)[text]), np.array(begin)[text]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(at), batch.column(1).take(at), pa.array(first + begin), pa.array(last + begin),
                    pa.array(core), pa.array(stretch)], names=["doc_id", "text_hash", "first", "last", "core", "stretch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text_hash", "text").mapInArrow(
        stretches, f"doc_id {kind}, text_hash bigint, first bigint, last bigint, core bigint, stretch bigint")
    again = found.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core").checkpoint()
    found = found.join(again, "core", "left_semi").checkpoint()
    kinds = found.groupBy("core", "stretch").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_hash", "first", "last")).alias("at"))
    kinds = kinds.select("core", "stretch", "n", "at.*").checkpoint()
    cores = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").checkpoint()

    parts = F.ceil(F.col("kinds") / STRETCHES).cast("int")
    compared = kinds.join(cores, "core").select(
        "core", F.pmod(F.xxhash64("stretch"), parts).cast("int").alias("part"), "stretch", (F.col("n") == 1).alias("alone"),
        (parts > 1).alias("split"), "doc_id", "text_hash", "first", "last")
    document = F.struct("doc_id").alias("id")
    wanted = compared.groupBy(document, "text_hash").agg(
        F.collect_list(F.struct("core", "part", "stretch", "alone", "split", "first", "last")).alias("cuts"))
    texts = docs.select(document, "text_hash", "text").join(wanted, ["id", "text_hash"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(bytes_list(batch.column(0)), batch.column(1)):
                fields = cuts.values.flatten()
                first, last = (x.to_pylist() for x in fields[5:])
                yield pa.RecordBatch.from_arrays(
                    [*fields[:5], pa.array([text[i : j + length] for i, j in zip(first, last)], pa.binary())],
                    names=["core", "part", "stretch", "alone", "split", "bytes"])

    strings = (
        texts.select("text", "cuts").mapInArrow(cut, "core bigint, part int, stretch bigint, alone boolean, split boolean, bytes binary")
        .repartition("core", "part").sortWithinPartitions("core", "part", "stretch")
        .mapInArrow(_compare(length), _COMPARED).checkpoint()
    )
    # strings of cores dealt over several parts meet here; one that only one part knows, once, is no repeat
    across = strings.where("low is not null").groupBy("low", "high").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1").checkpoint()
    apart = strings.where("low is not null and mine and times = 1").join(across, ["low", "high"], "left_semi")
    single = strings.where("mine and times > 1").select("core", "stretch", "start").unionByName(apart.select("core", "stretch", "start"))
    edges = kinds.where("n = 1").join(
        single.groupBy("core", "stretch").agg(F.collect_list("start").alias("at")), ["core", "stretch"]
    ).select("doc_id", "text_hash", F.explode("at").alias("start"), "first").select(
        "doc_id", "text_hash", (F.col("first") + F.col("start")).alias("first"), (F.col("first") + F.col("start")).alias("last"))
    whole = found.join(kinds.where("n > 1").select("core", "stretch"), ["core", "stretch"], "left_semi").select(
        "doc_id", "text_hash", "first", "last")
    return whole.unionByName(edges).groupBy(document, "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("starts"))


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` with all bytes of each character that loses one."""
    first = np.flatnonzero(data & 0xC0 != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, first), np.diff(first, append=len(data)))


def remove_repeats(docs: DataFrame, length: int = 400, keep_text: bool = True, as_text: bool = False) -> DataFrame:
    """``docs`` without the bytes that a repeated string of ``length`` bytes covers.

    A string repeats if it also starts anywhere else, in the same document or
    another, overlaps included; no string crosses documents.  Adds ``kept
    binary`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``
    (removed runs).  With ``as_text``, ``kept`` is a string, and a character
    that loses a byte goes as a whole.  Null texts count as empty.  Rows repeated with id and text
    repeat each other's strings.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    digest, same_id, same_digest, starts, both = (free_name(docs, x) for x in ("text_hash", "same_id", "same_hash", "starts", "repeats"))
    keyed = docs.withColumn(digest, F.xxhash64("text"))
    repeats = find_repeats(keyed.select("doc_id", F.col(digest).alias("text_hash"), "text"), length).select(
        F.col("id").alias(same_id), F.col("text_hash").alias(same_digest), F.col("starts").alias(starts))
    joined = keyed.join(repeats, (F.struct("doc_id") == F.col(same_id)) & (F.col(digest) == F.col(same_digest)), "left")
    joined = joined.withColumn(both, F.struct("text", starts)).drop(digest, same_id, same_digest, starts, *([] if keep_text else ["text"]))

    def make():
        def compute(column: pa.Array) -> list:
            kept, counts = [], []
            for text, starts in zip(bytes_list(column.field(0)), column.field(1)):
                if not starts.is_valid:
                    kept.append(text)
                    counts.append((len(text), 0, 0))
                    continue
                first, last = (x.to_numpy() for x in starts.values.flatten())
                edges = np.bincount(first, minlength=len(text) + 1) - np.bincount(last + length, minlength=len(text) + 1)
                gone = np.cumsum(edges)[:-1] > 0
                if as_text:
                    gone = _whole_characters(np.frombuffer(text, np.uint8), gone)
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                counts.append((len(text), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())))
            return [pa.array(kept, pa.binary()).cast(pa.string() if as_text else pa.binary()), *(pa.array(x, pa.int64()) for x in zip(*counts))]

        return compute

    return with_text_columns(joined, make, f"kept {'string' if as_text else 'binary'}, n_bytes bigint, n_removed bigint, n_spans bigint", False, source=both)
