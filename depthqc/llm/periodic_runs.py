"""Stretches of words that repeat themselves in a row, in whole texts.

A run is a stretch in which words a period apart are equal, over several periods
and up to its full extent.  All runs of a text come from one suffix array over
its words.  Suffixes that begin alike form a class; classes are united by
decreasing common prefix, as Kruskal's algorithm does with the edges between
neighbours of the array.  Where a union makes two positions neighbours whose
distance fits into their common prefix several times, a run starts at the first:
its period is their distance, and its end is where their common prefix ends.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depthqc.llm.texts import bytes_list, with_text_columns

#: Bytes of texts whose words are sorted together (a longer text goes alone).
SORTED_BYTES = 3_000_000


def _word_numbers(texts: Sequence[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words from 1, with a 0 behind each text, and the place of each of these."""
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    words = pa.array([w for x in texts for w in x], pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    ends = np.cumsum(counts + 1) - 1
    numbers = np.zeros(len(words) + len(texts), np.int64)
    inside = np.ones(len(numbers), bool)
    inside[ends] = False
    numbers[inside] = words + 1
    return numbers, ends


def _repeated_neighbours(numbers: np.ndarray, ends: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours in the suffix array of each text that may share ``shortest`` words.

    The array is sorted by doubling prefixes; suffixes that are told apart drop
    out of further rounds.
    """
    n = len(numbers)
    key = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1)) * (int(numbers.max()) + 1) + numbers
    array = order = np.argsort(key)
    key, slots, rank, known, alike = key[order], np.arange(n), np.empty(n, np.int64), 1, np.empty(0, np.int64)
    while len(order):
        new = np.append(True, key[1:] != key[:-1])
        first = np.flatnonzero(new)
        sizes = np.diff(first, append=len(key))
        rank[order] = np.repeat(slots[first], sizes)
        if known <= shortest:
            alike = slots[~new]
        tied = np.repeat(sizes > 1, sizes)
        slots, order = slots[tied], order[tied]
        key = rank[order] * n + rank[order + known]
        at = np.argsort(key)
        order, key = order[at], key[at]
        array[slots] = order
        known *= 2
    return array[alike - 1], array[alike]


def _common_prefixes(numbers: list[int], before: list[int], suffix: list[int]) -> list[int]:
    """Words that each suffix shares with the one before it; suffixes come by their place in the text."""
    found, shared, last = [], 0, 0
    for a, b in zip(before, suffix):
        shared = max(shared - b + last, 0)
        while numbers[a + shared] == numbers[b + shared]:
            shared += 1
        found.append(shared)
        last = b
    return found


def _new_neighbours(edges: zip, repeats: int) -> list[tuple[int, int, int]]:
    """``(position, next position, common prefix)`` where uniting classes makes two positions neighbours.

    Only those are told whose distance fits into the prefix ``repeats - 1``
    times.  ``edges`` come by decreasing common prefix; a class is the sorted
    list of its positions, and the smaller class moves into the larger.
    """
    classes: dict[int, list[int]] = {}
    found, times = [], repeats - 1
    for a, b, shared in edges:
        into, moved = classes.get(a), classes.get(b)
        if into is None and moved is None:
            if a > b:
                a, b = b, a
            classes[a] = classes[b] = [a, b]
            if (b - a) * times <= shared:
                found.append((a, b, shared))
            continue
        into, moved = into or [a], moved or [b]
        if len(into) < len(moved):
            into, moved = moved, into
        last = None
        for k, x in enumerate(moved):
            at = bisect(into, x)
            if at and (left := into[at - 1]) != last and (x - left) * times <= shared:
                found.append((left, x, shared))
            if at < len(into) and ((right := into[at]) - x) * times <= shared and (k + 1 == len(moved) or moved[k + 1] > right):
                found.append((x, right, shared))
            into.insert(at, x)
            classes[x] = into
            last = x
        classes[into[0]] = classes[into[-1]] = into
    return found


def periodic_runs(texts: Sequence[list[bytes]], least_words: int = 6, repeats: int = 4) -> tuple[np.ndarray, ...]:
    """``(text, start, length, period)`` of all runs in texts given as lists of words, in this order.

    A run has ``least_words`` words or more and ``repeats`` periods or more.
    """
    numbers, ends = _word_numbers(texts)
    none = np.empty(0, np.int64)
    shortest = min(max(least_words, repeats * q) - q for q in range(1, least_words + 1))
    if len(numbers) == len(ends):
        return none, none, none, none
    before, suffix = _repeated_neighbours(numbers, ends, shortest)
    by_place = np.argsort(suffix)
    before, suffix = before[by_place], suffix[by_place]
    shared = np.array(_common_prefixes(numbers.tolist(), before.tolist(), suffix.tolist()), np.int64)
    falling = np.argsort(-shared, kind="stable")[: int((shared >= shortest).sum())]
    found = _new_neighbours(zip(before[falling].tolist(), suffix[falling].tolist(), shared[falling].tolist()), repeats)
    if not found:
        return none, none, none, none
    start, again, shared = np.array(found, np.int64).T
    period = again - start
    whole = (period + shared >= least_words) & (numbers[start - 1] != numbers[again - 1])
    start, period, shared = start[whole], period[whole], shared[whole]
    text = np.searchsorted(ends, start)
    start -= np.append(0, ends + 1)[text]
    order = np.lexsort((period, start, text))
    return text[order], start[order], (period + shared)[order], period[order]


def collapse_runs(docs: DataFrame, least_words: int = 6, repeats: int = 4, keep_text: bool = True) -> DataFrame:
    """``docs`` with the ``runs`` of each text and the text ``collapsed`` to one period of each.

    Words end at ASCII white space and are numbered from 0.  ``runs`` has the
    ``start``, ``length`` and smallest ``period`` of each stretch of at least
    ``least_words`` words and ``repeats`` periods that no neighbouring word
    extends, by start and period.  ``collapsed`` joins, with single spaces, the
    words that no run holds after its first period.  ``n_words`` counts all.  A
    null or empty text has no words and no runs.
    """
    if repeats < 2 or least_words < 2:
        raise ValueError("a run has at least two words and two periods")

    def make():
        def several(texts: list[list[bytes]]) -> tuple[list[bytes], tuple[np.ndarray, ...]]:
            text, start, length, period = periodic_runs(texts, least_words, repeats)
            left = [b" ".join(x) for x in texts]
            for k, first, last in zip(*np.unique(text, return_index=True), np.append(np.flatnonzero(np.diff(text)) + 1, len(text))):
                size = len(texts[k]) + 1
                edges = np.bincount((start + period)[first:last], minlength=size) - np.bincount((start + length)[first:last], minlength=size)
                stays = np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()
                left[k] = b" ".join(map(texts[k].__getitem__, stays))
            return left, (text, start, length, period)

        def compute(column: pa.Array) -> list:
            collapsed, counts, runs, held, size = [], [], [], [], 0
            texts = bytes_list(column)
            for k, text in enumerate(texts):
                held.append(text.split())
                size += len(text)
                if size >= SORTED_BYTES or k + 1 == len(texts):
                    left, found = several(held)
                    runs.append((found[0] + len(counts), *found[1:]))
                    collapsed += left
                    counts += map(len, held)
                    held, size = [], 0
            text, start, length, period = map(np.concatenate, zip(*runs))
            offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
            places = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], names=["start", "length", "period"])
            return [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), places), pa.array(collapsed, pa.binary()).cast(pa.string())]

        return compute

    return with_text_columns(
        docs, make, "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", keep_text)
