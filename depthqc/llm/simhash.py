"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Fingerprints within a few bits of each other agree on whole blocks of bits.
Those that share two of the blocks form a shard, and each shard is searched
with a BK-tree: children hang from their parent by their integer distance, and
a search follows only the edges within its radius.  Shards are small because
two blocks are many bits; a shard that is large all the same is split into
several trees, each searched by the fingerprints of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthqc.llm.texts import bytes_list, free_name, with_text_columns
from depthqc.operators.components import connected_components
from depthqc.session import ensure_checkpoint_dir

#: Fingerprints in one tree at most; a larger shard has several trees.
TREE_SIZE = 1024

#: Rows whose shards are searched together, and searches that run side by side.
BATCH_ROWS, SIDE_BY_SIDE = 100_000, 2048


def simhash(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed number; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    if len(words) > shingle:
        hashes = [digest(join(x), 42) for x in zip(*(words[i:] for i in range(shingle)))]
    else:
        hashes = [digest(join(words), 42)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``simhash bigint``.

    A-Z count as lower case, words end at ASCII white space, and a text of
    fewer words than a shingle is one shingle.  Null and empty texts get zero.
    """
    def make():
        return lambda column: [pa.array([simhash(x, shingle) for x in bytes_list(column)], pa.int64())]

    return with_text_columns(docs, make, "simhash bigint", keep_text)


class BKForest:
    """BK-trees over 64-bit numbers, one for each root, built and searched level by level."""

    def __init__(self, prints: np.ndarray, members: np.ndarray, roots: np.ndarray):
        """``members``: places in ``prints``; ``roots``: the place of each one's root, itself for a root."""
        self.prints, edges, children = prints, [], []
        below, waiting = roots.copy(), members
        while True:
            moves = below != waiting
            waiting, below = waiting[moves], below[moves]
            if not len(waiting):
                break
            edge = below * 65 + np.bitwise_count(prints[waiting] ^ prints[below])
            found, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(found)
            children.append(waiting[first])
            below = waiting[first][which]
        self.edges, self.children = (np.concatenate([*x, np.empty(0, np.int64)]) for x in (edges, children))
        order = np.argsort(self.edges)
        self.edges, self.children = self.edges[order], self.children[order]

    def within(self, queries: np.ndarray, roots: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's place and a tree node's place, at most ``radius`` bits apart."""
        asked, found, node = [], [], roots
        while len(queries):
            distance = np.bitwise_count(self.prints[queries] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            asked.append(queries[near])
            found.append(node[near])
            first = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            many = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), "right") - first
            queries = np.repeat(queries, many)
            step = np.arange(len(queries)) - np.repeat(np.cumsum(many) - many, many)
            node = self.children[np.repeat(first, many) + step]
        return np.concatenate([*asked, np.empty(0, np.int64)]), np.concatenate([*found, np.empty(0, np.int64)])


def _tops(above: np.ndarray, x: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := above[x], x):
        x = up
    return x


def _unite(above: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Bring each pair under one top, the smallest place of its group."""
    while len(a):
        a, b = _tops(above, a), _tops(above, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(above, np.maximum(a, b), np.minimum(a, b))


def _search_shards(shard: np.ndarray, prints: np.ndarray, member: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join up all near fingerprints of each shard: each print with the first of its group.

    Rows come sorted by shard, members of the tree first."""
    starts = np.flatnonzero(np.diff(shard, prepend=shard[0] - 1))
    root = np.repeat(starts, np.diff(starts, append=len(shard)))
    unsigned = prints.view(np.uint64)
    members = np.flatnonzero(member)
    forest = BKForest(unsigned, members, root[members])
    above = np.arange(len(shard))
    for k in range(0, len(shard), SIDE_BY_SIDE):
        at = np.arange(k, min(k + SIDE_BY_SIDE, len(shard)))
        _unite(above, *forest.within(at, root[at], radius))
    top = _tops(above, np.arange(len(shard)))
    linked = top != np.arange(len(shard))
    return prints[linked], prints[top[linked]]


def _block_keys(bits: Column, distance: int) -> Column:
    """The shards of a fingerprint: any that differs in ``distance`` bits shares one of them."""
    n = distance + 2
    cuts = [64 * i // n for i in range(n + 1)]
    block = [F.shiftrightunsigned(bits, lo).bitwiseAND(F.lit((1 << hi - lo) - 1)) for lo, hi in zip(cuts, cuts[1:])]
    return F.array(*(
        F.shiftleft(block[i], 40).bitwiseOR(F.shiftleft(block[j], 8)).bitwiseOR(F.lit(k))
        for k, (i, j) in enumerate(combinations(range(n), 2))))


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """``(a, b)`` links that join up all of the distinct ``simhash`` values within ``distance`` bits.

    Two values so near are in one group of the links, though not each such pair
    has a link of its own.
    """
    if not 0 < distance <= 6:
        raise ValueError("distance must be from 1 to 6 bits")
    keyed = prints.select("simhash", F.explode(_block_keys(F.col("simhash"), distance)).alias("shard"))
    shared = keyed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    trees = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("simhash"), trees).cast("int")
    dealt = (
        keyed.join(shared, "shard").withColumn("own", own)
        .select("shard", "simhash", "own", F.explode(F.sequence(F.lit(0), "own")).alias("tree"))
        .select("shard", "tree", "simhash", (F.col("own") == F.col("tree")).alias("member"))
        .repartition("shard", "tree").sortWithinPartitions("shard", "tree", F.desc("member"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def search(last: bool) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            shard, tree, prints_, member = (table.column(i).to_numpy() for i in range(4))
            new = np.flatnonzero((np.diff(shard) != 0) | (np.diff(tree) != 0)) + 1
            number = np.zeros(len(shard), np.int64)
            number[new] = 1
            end = len(shard) if last else int(new[-1]) if len(new) else 0  # the last shard may go on
            held[:] = [] if last else table.slice(end).to_batches()
            if end:
                a, b = _search_shards(np.cumsum(number)[:end], prints_[:end].copy(), member[:end], distance)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                if sum(x.num_rows for x in held) >= BATCH_ROWS:
                    yield from search(last=False)
        if held:
            yield from search(last=True)

    return dealt.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, simhash, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and ``component_id`` is the smallest id that can be reached over links.
    Equal fingerprints are searched once, however many documents have them.
    Rows without an id take part; a group in which no row has an id gets a null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs.select("doc_id", "text"), shingle, keep_text=False).checkpoint()
    prints = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_links(prints, distance)).withColumnRenamed("node", "simhash")
    grouped = prints.join(groups, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id")).checkpoint()
    by_print = grouped.join(named, "component").select("simhash", "component_id").checkpoint()
    return marked.join(by_print, "simhash").select("doc_id", "simhash", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates: that of the smallest id.

    Repeated rows of that id all stay, and so do all rows without an id, which
    nothing tells apart.
    """
    found, kept_id = near_duplicates(docs, shingle, distance), free_name(docs, "kept_id")
    kept = found.where(F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))).select(F.col("doc_id").alias(kept_id)).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")
