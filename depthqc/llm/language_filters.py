"""Language identification with Bloom filters that answer for all languages at once.

Every slot of the filter holds a bit for each language.  The slots of an
n-gram, combined with "and", give all languages that use it.  For a text, the
n-grams of each language are counted, the hits that a filter of its fill gives
by chance are taken off, and the language that covers most of the text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthqc.llm.texts import text_list, with_text_columns

#: An n-gram belongs to a language if it makes up this share of the language's n-grams, so at most 1/share do.
LEAST_SHARE = 1e-5

#: Slots of the filter, as a power of two, and places of an n-gram in it.
SLOT_BITS, PLACES = 21, 3

#: Bytes of text that are looked at in one go (a longer text goes alone).
JOINED_BYTES = 1_000_000

_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
_LETTERS = bytes(x if 97 <= x <= 122 or x >= 128 else 32 for x in range(256))


def letters_of(text: str) -> bytes:
    """The words of a text in lower case, with one space around each; nothing if it has no letter."""
    if not any(map(str.isalpha, text)):
        return b""
    return b" " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" "


def grams_of(data: np.ndarray) -> np.ndarray:
    """The strings of five bytes, as numbers."""
    if len(data) < 5:
        return np.empty(0, np.uint64)
    wide = data.astype(np.uint64)
    return wide[:-4] | wide[1:-3] << np.uint64(8) | wide[2:-2] << np.uint64(16) | wide[3:-1] << np.uint64(24) | wide[4:] << np.uint64(32)


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for odd in _ODD[:PLACES]:
        yield (grams * np.uint64(odd) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


@dataclass
class LanguageFilter:
    """``planes`` has a byte per slot for each eight languages."""

    languages: list[str]
    planes: list[np.ndarray]
    by_chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], language: np.ndarray, grams: np.ndarray) -> LanguageFilter:
        """``languages`` come by falling prior: the first of equals wins."""
        planes = [np.zeros(1 << SLOT_BITS, np.uint8) for _ in range(0, len(languages), 8)]
        for k in range(len(languages)):
            for slots in _slots(grams[language == k]):
                planes[k // 8][slots] |= np.uint8(1 << k % 8)
        fill = [np.count_nonzero(planes[k // 8] & (1 << k % 8)) / (1 << SLOT_BITS) for k in range(len(languages))]
        return cls(languages, planes, np.array(fill) ** PLACES)

    def covered(self, grams: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams that each language has; ``ends``: places behind each text's last one."""
        hits = np.zeros((len(ends), len(self.languages)))
        slots = list(_slots(grams))
        for k, plane in enumerate(self.planes):
            mask = plane[slots[0]]
            for more in slots[1:]:
                mask &= plane[more]
            bits = np.arange(256)[:, None] >> np.arange(min(8, len(self.languages) - 8 * k)) & 1
            begin = 0
            for text, end in enumerate(ends.tolist()):
                hits[text, 8 * k : 8 * k + 8] = np.bincount(mask[begin:end], minlength=256) @ bits
                begin = end
        share = hits / np.maximum(np.diff(ends, prepend=0), 1)[:, None]
        return np.maximum((share - self.by_chance) / (1 - self.by_chance), 0)

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and the share of its n-grams that this language has."""
        found, scores = [], []
        held: list[bytes] = []

        def flush() -> None:
            grams = [grams_of(np.frombuffer(x, np.uint8)) for x in held]
            covered = self.covered(np.concatenate(grams), np.cumsum([len(x) for x in grams]))
            best = covered.argmax(axis=1)
            some = np.array([bool(x) for x in held])
            found.extend(self.languages[k] if ok else "und" for k, ok in zip(best.tolist(), some.tolist()))
            scores.append(np.where(some, covered[np.arange(len(held)), best], 0.0))
            held.clear()

        size = 0
        for text in texts:
            held.append(letters_of(text) if self.languages else b"")
            size += len(held[-1])
            if size >= JOINED_BYTES:
                flush()
                size = 0
        if held and self.languages:
            flush()
        found += ["und"] * len(held)
        scores.append(np.zeros(len(held)))
        return found, np.concatenate(scores)


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """A filter of the n-grams that each ``lang`` of ``docs(text, lang)`` uses regularly.

    All texts are counted.  Rows without a language or a letter are left out;
    a rare stray n-gram, as from a quotation, makes no member.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for text, lang in zip(text_list(batch.column(0)), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(letters_of(text))
            for lang, parts in texts.items():
                grams, n = np.unique(grams_of(np.frombuffer(b"".join(parts), np.uint8)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counted = (
        docs.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    )
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").toArrow().to_pydict()
    if not totals["lang"]:
        return LanguageFilter([], [], np.empty(0))
    shares = docs.sparkSession.createDataFrame(list(zip(totals["lang"], range(len(totals["lang"])), [max(1.0, LEAST_SHARE * x) for x in totals["total"]])), "lang string, number int, least double")
    members = counted.join(F.broadcast(shares), "lang").where("n >= least").select("number", "gram").toArrow()
    return LanguageFilter.build(totals["lang"], members.column(0).to_numpy(), members.column(1).to_numpy().view(np.uint64))


def identify_languages(docs: DataFrame, known: LanguageFilter, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred string`` and ``lang_score double``.

    The score is the share of the text's n-grams that the language has.  A text
    that is null or has no letter is ``und`` with a score of zero, and so is
    every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def make():
        def compute(column: pa.Array) -> list:
            found, scores = shared.value.identify(text_list(column))
            return [pa.array(found, pa.string()), pa.array(scores, pa.float64())]

        return compute

    return with_text_columns(docs, make, "lang_pred string, lang_score double", keep_text)
