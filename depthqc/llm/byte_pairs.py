"""Byte-level byte-pair encoding and decoding of whole texts.

The merges of a piece of text are driven by a queue with one bucket per merge
rank.  A bucket holds positions in the piece's linked list of tokens, a
two-level bitmap tells which buckets are filled, and finding its first set bit
gives the next rank.  Entries that a neighbouring merge made stale are skipped.
A piece of n bytes takes in the order of n steps, however long it is.
"""

from __future__ import annotations

import base64
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from depthqc.llm.texts import list_array, text_list, with_text_columns

#: How texts are split before merging, in the public GPT-2 vocabulary's form.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose encoding a process remembers; it starts afresh when they are more.
REMEMBERED_PIECES = 600_000

#: Characters of text that are split at a time, and bytes that are merged at a time (a longer text or piece goes alone).
SPLIT_CHARS, MERGED_BYTES = 2_000_000, 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file, which has a line for each."""
    lines = open(path, "rb").read().split(b"\n")
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairMerger:
    """Encodes pieces of text with the ranks of a vocabulary.

    Many pieces are merged in one go: they stand in one linked list, kept apart
    by stops that pair with nothing.
    """

    STOP = -1
    MERGED = -2

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.bits = max(1, (self.size.bit_length() + 1) // 2)
        self.single = np.array([ranks[bytes([x])] for x in range(256)], np.int32)
        #: the rank of two neighbouring tokens' union, for those that have one
        self.pairs = {
            left * self.size + right: rank
            for token, rank in ranks.items() for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        get = self.pairs.get
        firsts = self.single.tolist()
        self.byte_pairs = np.array([[get(a * self.size + b, -1) for b in firsts] for a in firsts], np.int32)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each piece has."""
        data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
        stops = np.cumsum([len(x) + 1 for x in pieces]) - 1
        tokens = self.single[data]
        tokens[stops] = self.STOP
        ranks = np.append(self.byte_pairs[data[:-1], data[1:]], np.int32(-1))
        ranks[stops] = -1
        ranks[stops[stops > 0] - 1] = -1
        merged = np.array(self._merge(tokens.tolist(), ranks), np.int32)
        left = merged >= 0
        ends = np.cumsum(left)[stops]
        return merged[left], np.diff(ends, prepend=0)

    def _merge(self, tokens: list[int], ranks: np.ndarray) -> list[int]:
        bits, size, union = self.bits, self.size, self.pairs.get
        low, merged_away = (1 << bits) - 1, self.MERGED
        at = np.flatnonzero(ranks >= 0)
        at = at[np.argsort(ranks[at], kind="stable")]
        known, first = np.unique(ranks[at], return_index=True)
        # places known from the start wait in falling order, later ones in a heap
        first_found = {rank: places[::-1].tolist() for rank, places in zip(known.tolist(), np.split(at, first[1:]))}
        found_later: dict[int, list[int]] = {}
        filled, top = [0] * (1 << bits), 0
        for rank in first_found:
            filled[rank >> bits] |= 1 << (rank & low)
            top |= 1 << (rank >> bits)
        pair, after, before = ranks.tolist(), list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))

        while top:
            group = (top & -top).bit_length() - 1
            inner = filled[group]
            rank = group << bits | (inner & -inner).bit_length() - 1
            bucket = first_found.get(rank)
            if rank in found_later:
                if bucket:
                    found_later[rank] += first_found.pop(rank)
                    heapify(found_later[rank])
                bucket = found_later[rank]
                take = partial(heappop, bucket)
            else:
                take = bucket.pop
            base, lower = rank * size, False
            while bucket:
                i = take()
                if pair[i] != rank:
                    continue
                gone = after[i]
                right = after[i] = after[gone]
                before[right] = i
                tokens[i], tokens[gone], pair[gone], pair[i] = rank, merged_away, -1, -1
                for place, key in ((i, base + tokens[right] if tokens[right] >= 0 else -1), (left := before[i], tokens[left] * size + rank if left >= 0 else -1)):
                    if key < 0:
                        continue
                    new = pair[place] = union(key, -1)
                    if new >= 0:
                        if new < rank:
                            lower = True
                        if new in found_later:
                            heappush(found_later[new], place)
                        else:
                            found_later[new] = [place]
                            filled[new >> bits] |= 1 << (new & low)
                            top |= 1 << (new >> bits)
                if lower:  # that pair comes before the rest of this bucket
                    break
            if not bucket:
                first_found.pop(rank, None)
                found_later.pop(rank, None)
                filled[group] &= ~(1 << (rank & low))
                if not filled[group]:
                    top &= ~(1 << group)
        return tokens


class PieceEncoder:
    """Packed ids of pieces, each encoded once while it is remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger = PairMerger(ranks)
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        batch, size = [], 0
        for piece in pieces.difference(self.known):
            data = piece.encode()
            if (rank := self.merger.ranks.get(data)) is not None:
                self.known[piece] = rank.to_bytes(4, "little")
                continue
            batch.append((piece, data))
            size += len(data)
            if size >= MERGED_BYTES:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[tuple[str, bytes]]) -> None:
        if batch:
            ids, sizes = self.merger.encode([data for _, data in batch])
            packed, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(sizes)).tolist()
            start = 0
            for (piece, _), end in zip(batch, ends):
                self.known[piece] = packed[start:end]
                start = end

    def texts(self, texts: list[str], split) -> list[bytes]:
        """Packed ids of each text."""
        found, start = [], 0
        while start < len(texts):
            pieces, size = [], 0
            while start < len(texts) and size < SPLIT_CHARS:
                pieces.append(split(texts[start]))
                size += len(texts[start])
                start += 1
            self.learn(set().union(*pieces))
            found += [b"".join(map(self.known.__getitem__, x)) for x in pieces]
        return found


@lru_cache(1)
def piece_encoder(ranks: Broadcast) -> PieceEncoder:
    """The encoder of a broadcast vocabulary, with what it remembers from earlier tasks of this process."""
    return PieceEncoder(ranks.value)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``ids array<int>``, the token ids of each whole text.

    Every match of ``pattern`` is encoded by itself and special tokens are
    ordinary text.  A null or empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary

    def make():
        encoder, split = piece_encoder(shared), regex.compile(pattern).findall

        def compute(column: pa.Array) -> list:
            found = encoder.texts(text_list(column), split)
            return [list_array(np.frombuffer(b"".join(found), "<i4"), (len(x) // 4 for x in found))]

        return compute

    return with_text_columns(docs, make, "ids array<int>", keep_text)


def decode_ids(docs: DataFrame, ranks: dict[bytes, int], keep_ids: bool = True) -> DataFrame:
    """``docs`` with ``decoded binary``, the bytes that its column ``ids`` stands for.

    Null ids decode to no bytes; an id outside the vocabulary is an error.
    """
    vocabulary = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        vocabulary[rank] = token
    shared = docs.sparkSession.sparkContext.broadcast(pa.array(vocabulary, pa.binary()))

    def make():
        def compute(column: pa.Array) -> list:
            found = shared.value.take(column.flatten())
            if found.null_count:
                raise ValueError("an id stands for no token")
            # the tokens' bytes lie one after another, so texts are told apart by their ends alone
            ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy()))
            _, offsets, data = found.buffers()
            offsets = np.frombuffer(offsets, np.int32, len(found) + 1, 4 * found.offset) if len(found) else np.zeros(1, np.int32)
            return [pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(offsets[ends]), data])]

        return compute

    return with_text_columns(docs, make, "decoded binary", keep_ids, source="ids")
