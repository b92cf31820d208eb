"""Quality rules whose limits follow from each source and language.

A few figures describe how a text is written.  For every source and language,
mergeable quantile sketches learn what is usual there, and documents far outside
it are rejected.  A text that is too short or mostly repeats itself fails
whatever is usual.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthqc.llm.texts import bytes_list, free_name, with_text_columns

#: Words that a text must have, and the greatest percentage of them in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50

#: Figures of a text that are held against what is usual, with the distance from the median that is always allowed.
LIMITED = {"word_length": 2.0, "symbols_per_word": 0.2, "duplicate_lines": 0.3, "repeated_words": 0.3}

#: Times the distance between the median and the lower or upper eighth that is allowed beside it.
SPREADS = 6.0

#: Documents' worth of the whole language that count beside those of a source, and points that tell a distribution.
SHARED_DOCUMENTS, POINTS = 100, 200

_SYMBOLS = b"#*$%&|<>"
_COLUMNS = "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint"


def text_figures(text: bytes) -> tuple[int, ...]:
    """Words, characters in words, symbols, lines with a word, those equal to an earlier one, and words in
    three-word windows that occur again."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated, often = 0, len(set(windows)) < len(windows) and Counter(windows)
    if often:
        inside = np.zeros(len(words), bool)
        at = np.fromiter((often[x] > 1 for x in windows), bool, len(windows))
        for k in range(3):
            inside[k : k + len(at)] |= at
        repeated = int(inside.sum())
    return len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, _SYMBOLS)), len(lines), len(lines) - len(set(lines)), repeated


def describe_texts(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with the figures of each whole text; all are zero for a null or empty one."""
    def make():
        return lambda column: [pa.array(x, pa.int64()) for x in zip(*map(text_figures, bytes_list(column)))]

    return with_text_columns(docs, make, _COLUMNS, keep_text)


def _ratios() -> dict:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines": F.col("n_dup_lines") / lines, "repeated_words": F.col("n_repeat_words") / words}


def _blended_quantiles(own: str, whole: str, share: Column, ranks: tuple[float, ...]) -> list[Column]:
    """Quantiles of what two sketches have seen, when ``share`` of the blend is from ``own``."""
    def points(sketch: str, weight: Column) -> Column:
        values = F.kll_sketch_get_quantile_double(sketch, F.array(*(F.lit((k + 0.5) / POINTS) for k in range(POINTS))))
        return F.transform(values, lambda x: F.struct(x.alias("value"), (weight / POINTS).alias("weight")))

    def until_reached(at: Column, x: Column) -> Column:
        return F.when(at["left"] > 0, F.struct((at["left"] - x["weight"]).alias("left"), x["value"].alias("value"))).otherwise(at)

    blend = F.array_sort(F.concat(points(own, share), points(whole, 1 - share)))
    begin = (F.struct(F.lit(x).alias("left"), F.lit(None).cast("double").alias("value")) for x in ranks)
    return [F.aggregate(blend, x, until_reached)["value"] for x in begin]


def usual_limits(described: DataFrame) -> DataFrame:
    """``(usual)``: for each language and source, a record of them and the least and most of each figure.

    One sketch per figure, language and source is merged from those of all
    tasks, and those of a language's sources are merged in turn.  The quantiles
    are those of a blend of both, in which a source weighs the more the more
    documents it has.  Null languages and sources are groups like any other.
    """
    ratios = _ratios()
    sketched = described.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(ratios[x]).alias(x) for x in LIMITED)).checkpoint()
    whole = sketched.groupBy("lang").agg(*(F.kll_merge_agg_double(x).alias(f"lang_{x}") for x in LIMITED)).withColumnRenamed("lang", "of_lang")
    both = sketched.join(whole, F.col("lang").eqNullSafe(F.col("of_lang")))
    limits, share = [], F.col("n") / (F.col("n") + SHARED_DOCUMENTS)
    for name, slack in LIMITED.items():
        low, middle, high = _blended_quantiles(name, f"lang_{name}", share, (0.125, 0.5, 0.875))
        spread = SPREADS * F.least(middle - low, high - middle) + slack
        limits += [(middle - spread).alias(f"least_{name}"), (middle + spread).alias(f"most_{name}")]
    return both.select(F.struct("lang", "source", *limits).alias("usual"))


def apply_quality_rules(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs(text, lang, source)`` with the figures of each text, ``base_failed`` and ``kept``.

    Documents that fail the fixed rules are not kept and don't count for what
    is usual; of the others those within the limits of their language and
    source are kept.
    """
    described = describe_texts(docs.drop("base_failed", "kept"), keep_text).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))).checkpoint()
    usual = free_name(described, "usual")
    limits = usual_limits(described).withColumnRenamed("usual", usual)
    within = F.col(usual).isNotNull()
    for name, ratio in _ratios().items():
        within &= ratio.between(F.col(f"{usual}.least_{name}"), F.col(f"{usual}.most_{name}"))
    same = F.col("lang").eqNullSafe(F.col(f"{usual}.lang")) & F.col("source").eqNullSafe(F.col(f"{usual}.source"))
    return described.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))).drop(usual)
