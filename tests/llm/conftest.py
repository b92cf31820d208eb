"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SYLLABLES = {"en": ["the", "on", "ing", "er", "wh", "sh"], "de": ["sch", "und", "keit", "ein", "ung", "ü"], "fr": ["eau", "é", "oui", "tre", "que", "ç"]}


def prose(lang: str, words: int, seed: int) -> str:
    """Invented sentences from the syllables of one language."""
    rng = random.Random(seed)
    made = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)]
    return " ".join(w + "." if k % 9 == 8 else w for k, w in enumerate(made))


def odd_rows() -> list[tuple]:
    """``(doc_id, text, lang, source)`` with nulls, empty and very long texts, ties and repeated rows."""
    long = prose("en", 30_000, 99)
    return [
        (1, None, "en", "a"), (2, "", "en", None), (3, " \n\t ", None, "a"), (4, long, "en", "a"), (5, "123 !!", "de", "b"),
        (6, "é", "fr", "b"), (7, "same text here", "en", "b"), (7, "same text here", "en", "b"), (8, "same text here", "en", "b"),
        (None, "no id but a text", "en", "b"), (None, None, None, None), (9, "x" * 5000, "en", "a"), (10, "   \U0001f600 wide", "en", "a"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd rows with extra columns whose names operators use themselves."""
    rows = [(*r, k, "kept", 1.5) for k, r in enumerate(odd_rows())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, row int, Rare string, usual double")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
