"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Candidates stand in Parquet blocks, in the order of a Hilbert curve through the
directions of their vectors, and every block has a zone map: the least and the
greatest value of each dimension.  Interval arithmetic over a zone map bounds
the score that an anchor can reach in a block, and only blocks whose bounds meet
one of the anchor's score windows are read for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from depthqc.session import all_pairs, scratch_path

#: Rows in a block at most, bytes of its vectors (but for 16 rows), anchors that are searched for together, and zone maps that are looked at together.
BLOCK_ROWS, BLOCK_BYTES, TILE_ANCHORS, PACKED_ZONES = 1024, 1 << 20, 512, 1024

#: Found rows that a task holds before it drops those that better ones of the same window replace.
HELD_ROWS = 500_000

#: Dimensions that the curve runs through, and where it cuts a standardised component into eight equally likely cells.
CURVE_DIMENSIONS, CELL_EDGES = 20, (-1.15, -0.674, -0.319, 0.0, 0.319, 0.674, 1.15)

_ANY = np.iinfo(np.int64).max >> 12


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` on the Hilbert curve through a grid of ``2 ** bits`` cells a side."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        side, below = 1 << level, (1 << level) - 1
        for axis in axes:
            upper = (axis & side) != 0
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turn
    key = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | axis >> level & 1
    return key


def _whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, label, place, vector)`` of usable rows, with whole numbers as components, packed."""
    usable = vectors.select("vec_id", "label", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            sizes = np.diff(column.offsets.to_numpy())
            values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            inside = np.arange(max(1, sizes.max(initial=0))) < sizes[:, None]
            whole = np.zeros(inside.shape)
            whole[inside] = values
            spread = np.sqrt(np.maximum((whole**2).sum(axis=1, keepdims=True) / np.maximum(sizes[:, None], 1), 1e-9))
            place = hilbert_keys(np.searchsorted(CELL_EDGES, whole[:, :CURVE_DIMENSIONS] / spread, "right"), 3)
            packed = values.astype("<i4").tobytes()
            ends = (4 * np.cumsum(sizes)).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(place), pa.array([packed[i:j] for i, j in zip([0, *ends], ends)], pa.binary())],
                names=["vec_id", "label", "place", "vector"])

    label = vectors.schema["label"].dataType.simpleString()
    return usable.withColumn("vec_id", F.col("vec_id").cast("bigint")).mapInArrow(run, f"vec_id bigint, label {label}, place bigint, vector binary")


def _matrix(vectors: list[bytes], least: int = 1) -> np.ndarray:
    """Packed vectors as rows; shorter ones end in zeros."""
    size = max(least, max(map(len, vectors), default=0) // 4)
    return np.frombuffer(b"".join(x.ljust(4 * size, b"\0") for x in vectors), "<i4").reshape(len(vectors), size).astype(np.float64)


def _same_size(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = max(a.shape[1], b.shape[1])
    return tuple(x if x.shape[1] == size else np.pad(x, ((0, 0), (0, size - x.shape[1]))) for x in (a, b))


def write_blocks(vectors: DataFrame, path: str) -> None:
    """Write whole vectors as blocks of one label each, in the order of the curve, with their zone maps."""
    label = vectors.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            nonlocal number
            number += 1
            rows = sorted(held, key=lambda x: x[0])
            matrix = _matrix([x[2] for x in rows])
            low, high = (x.astype("<i4").tobytes() for x in (matrix.min(axis=0), matrix.max(axis=0)))
            return pa.RecordBatch.from_pylist([{
                "block": number, "label": rows[0][1], "low": low, "high": high,
                "ids": np.array([x[0] for x in rows], "<i8").tobytes(), "vectors": matrix.astype("<i4").tobytes()}], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("block", pa.int64()), ("label", batch.schema.field(1).type), *((x, pa.binary()) for x in ("low", "high", "ids", "vectors"))])
            for row in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                full = len(held) >= BLOCK_ROWS or len(held) >= 16 and len(held) * len(row[2]) >= BLOCK_BYTES
                if held and (full or held[0][1] != row[1]):
                    yield block()
                    held = []
                held.append(row)
        if held:
            yield block()

    ordered = vectors.repartitionByRange("label", "place", "vec_id").sortWithinPartitions("label", "place", "vec_id")
    ordered.mapInArrow(run, f"block bigint, label {label}, low binary, high binary, ids binary, vectors binary").write.parquet(path)


def _windows(scores: list[list[int]], share: tuple[int, int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each window of each anchor; unused ones are empty."""
    width = max(map(len, scores))
    low, high = np.full((len(scores), width), _ANY), np.full((len(scores), width), -_ANY)
    for k, row in enumerate(scores):
        for w, score in enumerate(row):
            low[k, w], high[k, w] = (-_ANY, _ANY) if share is None else (-(-share[0] * score // 100), share[1] * score // 100)
    return low, high


_CHOSEN = "block bigint, anchors binary, wanted binary, low binary, high binary"


def _choose(same_label: bool, share: tuple[int, int] | None):
    """Blocks whose bounds meet a window of an anchor, each with the anchors that must read it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, zones in zip(*(batch.column(batch.schema.get_field_index(x)).to_pylist() for x in ("anchors", "zones"))):
                wanted, least = _same_size(_matrix([x["vector"] for x in anchors]), _matrix([x["low"] for x in zones]))
                wanted, most = _same_size(wanted, _matrix([x["high"] for x in zones], wanted.shape[1]))
                above, below = np.maximum(wanted, 0), np.minimum(wanted, 0)
                greatest, smallest = above @ most.T + below @ least.T, above @ least.T + below @ most.T
                low, high = _windows([x["scores"] for x in anchors], share)
                meets = np.zeros(greatest.shape, bool)
                for w in range(low.shape[1]):
                    meets |= (greatest >= low[:, w, None]) & (smallest <= high[:, w, None])
                labels = {x["label"] for x in anchors}
                own = {label: np.array([x["label"] == label for x in anchors]) for label in labels}
                ids, found = np.array([x["vec_id"] for x in anchors], "<i8"), []
                for k, zone in enumerate(zones):
                    same = own.get(zone["label"], np.zeros(len(anchors), bool))
                    at = np.flatnonzero(meets[:, k] & (same if same_label else ~same))
                    if len(at):
                        found.append((zone["block"], *(x[at].tobytes() for x in (ids, wanted.astype("<i4"), low, high))))
                for k in range(0, len(found), 64):
                    block, *packed = zip(*found[k : k + 64])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block, pa.int64()), *(pa.array(x, pa.binary()) for x in packed)],
                        names=["block", "anchors", "wanted", "low", "high"])

    return run


def _first_of_windows(rows: list[np.ndarray], most: int) -> list[np.ndarray]:
    """Of ``(anchor, window, id, score)`` columns, the first ``most`` rows of each window."""
    anchor, window, found, score = rows
    order = np.lexsort((found, -score, window, anchor))
    new = np.append(True, (np.diff(anchor[order]) != 0) | (np.diff(window[order]) != 0))[: len(order)]
    first = np.flatnonzero(new)
    rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return [x[order[rank < most]] for x in rows]


def _read(most: int):
    """The best rows of each window among the blocks of a task."""

    def scores(ids: bytes, vectors: bytes, anchors: bytes, wanted: bytes, low: bytes, high: bytes) -> list[np.ndarray]:
        ids, anchors = np.frombuffer(ids, "<i8"), np.frombuffer(anchors, "<i8")
        low, high = (np.frombuffer(x, np.int64).reshape(len(anchors), -1) for x in (low, high))
        wanted, vectors = _same_size(*(np.frombuffer(x, "<i4").astype(np.float64).reshape(n, -1) for x, n in ((wanted, len(anchors)), (vectors, len(ids)))))
        # one number holds a score and, for ties, the place of its row, which stand by id
        ranked = (wanted @ vectors.T).astype(np.int64) * BLOCK_ROWS + np.arange(BLOCK_ROWS - 1, BLOCK_ROWS - 1 - len(ids), -1)
        ranked[anchors[:, None] == ids] = np.iinfo(np.int64).min
        ranked = np.sort(ranked, axis=1)[:, ::-1]
        found = []
        for w in range(low.shape[1]):
            first = (ranked >= (high[:, w, None] + 1) * BLOCK_ROWS).sum(axis=1)
            at = first[:, None] + np.arange(min(most, len(ids)))
            best = np.take_along_axis(ranked, np.minimum(at, len(ids) - 1), axis=1)
            anchor, place = np.nonzero((at < len(ids)) & (best >= low[:, w, None] * BLOCK_ROWS))
            best = best[anchor, place]
            found.append((anchors[anchor], np.full(len(anchor), w), ids[BLOCK_ROWS - 1 - best % BLOCK_ROWS], best // BLOCK_ROWS))
        return [np.concatenate(x) for x in zip(*found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def best() -> list[np.ndarray]:
            return _first_of_windows([np.concatenate(x) for x in zip(*held)], most)

        def told(rows: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in rows], names=["anchor_id", "window", "found_id", "score"])

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(6))):
                held.append(scores(*row))
                size += len(held[-1][0])
                if size >= HELD_ROWS:
                    held = [best()]
                    size = len(held[0][0])
                    if size >= HELD_ROWS // 2:
                        yield told(held[0])
                        held, size = [], 0
        if held:
            yield told(best())

    return run


def _search(tiles: DataFrame, path: str, same_label: bool, share: tuple[int, int] | None, most: int) -> DataFrame:
    """``(anchor_id, window, rank, found_id, score)``: the first ``most`` rows in each window of the anchors in ``tiles``."""
    blocks = tiles.sparkSession.read.parquet(path)
    packs = max(1, -(-blocks.count() // PACKED_ZONES))
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(packs)).alias("pack")).agg(
        F.collect_list(F.struct("block", "label", "low", "high")).alias("zones"))
    chosen = all_pairs(zones, tiles, "tile").select("anchors", "zones").mapInArrow(_choose(same_label, share), _CHOSEN)
    read = blocks.select("block", "ids", "vectors").join(chosen, "block").select("ids", "vectors", "anchors", "wanted", "low", "high")
    found = read.mapInArrow(_read(most), "anchor_id bigint, window bigint, found_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100), scale: int = 256,
) -> DataFrame:
    """Hard negatives for the best positives of each anchor in ``vectors(vec_id, embedding, label)``.

    A score is the inner product of two vectors, each component ``x`` taken as
    ``floor(scale * x)``, so that results are exact; ties go to the smaller id.
    An anchor's positives are the ``positives`` best other rows of its label.  A
    positive's negatives are the ``negatives`` best rows of other labels that
    score ``share`` percent of the positive's score, bounds included.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id or label, or with a vector that is null or has a null or
    non-finite component, take no part.  A shorter vector counts as ending in
    zeros.  Of several anchors with one id, the one of the least label and
    vector asks, and rows that bear an anchor's id are never found for it.
    Other repeated rows are found repeatedly.
    """
    spark = vectors.sparkSession
    folder = scratch_path(spark, "hard-negatives")
    whole = _whole_vectors(vectors, scale)
    write_blocks(whole, f"{folder}/blocks")
    asking = whole.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first")).select("vec_id", "first.*")
    asking.write.parquet(f"{folder}/anchors")
    asking = spark.read.parquet(f"{folder}/anchors")
    many = max(1, -(-asking.count() // TILE_ANCHORS))

    def tiles(anchors: DataFrame) -> DataFrame:
        return anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(many)).alias("tile")).agg(
            F.collect_list(F.struct("vec_id", "label", "vector", "scores")).alias("anchors"))

    best = _search(tiles(asking.withColumn("scores", F.array(F.lit(0).cast("bigint")))), f"{folder}/blocks", True, None, positives)
    best.select("anchor_id", "rank", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives")
    best = spark.read.parquet(f"{folder}/positives")
    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))), lambda x: x["positive_score"]).alias("scores"))
    found = _search(tiles(asking.join(scores, "vec_id")), f"{folder}/blocks", False, share, negatives)
    found = found.select("anchor_id", (F.col("window") + 1).cast("int").alias("of"), "rank", F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(best.withColumnRenamed("rank", "of"), ["anchor_id", "of"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
