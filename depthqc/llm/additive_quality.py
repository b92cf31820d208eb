"""Document quality from lookup tables: a generalised additive model with pairwise interactions.

Each feature of a text has a table of bins, and so have a few pairs of
features.  The tables are learned by boosting shallow trees on one feature after
another, round after round, so that none takes what belongs to another.  A
text's score is the sum of one entry from each table, which can be read and
plotted table by table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthqc.llm.samples import chosen_labels
from depthqc.llm.texts import bytes_list, with_text_columns

#: Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 50_000

FEATURES = (
    "log_words", "word_length", "symbols", "capitals", "digits", "stops", "exclamations", "different_words",
    "repeated_lines", "words_per_line", "longest_word",
)

#: Bins of a feature, and of each side of a pair's table; pairs that get a table.
BINS, PAIR_BINS, PAIRS = 64, 12, 6


def _bytes_in(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters, np.uint8))


_CAPITALS, _DIGITS = _bytes_in(bytes(range(65, 91))), _bytes_in(b"0123456789")
_LETTERS = _CAPITALS | _bytes_in(bytes(range(97, 123))) | (np.arange(256) >= 128)
_SYMBOLS, _STOPS, _EXCLAMATIONS = _bytes_in(b"#*$%&|<>=_{}[]\\^~"), _bytes_in(b".,;:?"), _bytes_in(b"!")


def text_features(text: bytes) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one text; an empty text has its own, all of them finite."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    n, n_lines = max(1, len(words)), max(1, len(lines))
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = max(1, int(seen[_LETTERS].sum()))
    return (
        np.log1p(len(words)), sum(map(len, words)) / n, seen[_SYMBOLS].sum() / n, seen[_CAPITALS].sum() / letters,
        seen[_DIGITS].sum() / letters, seen[_STOPS].sum() / n, seen[_EXCLAMATIONS].sum() / n,
        np.log1p(len(set(words))) / np.log1p(n), 1 - len(set(lines)) / n_lines, np.log1p(len(words) / n_lines),
        np.log1p(max(map(len, words), default=0)))


def _leaves(slope: np.ndarray, weight: np.ndarray, depth: int, least: float) -> np.ndarray:
    """Newton steps of a tree of that depth over ordered bins, one value per bin."""
    total, mass = slope.sum(), weight.sum()
    if depth and len(slope) > 1:
        left, left_mass = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gain = np.where(
            (left_mass >= least) & (mass - left_mass >= least),
            left**2 / (left_mass + 1) + (total - left) ** 2 / (mass - left_mass + 1) - total**2 / (mass + 1), 0.0)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > 1e-9:
            return np.concatenate([_leaves(slope[:cut], weight[:cut], depth - 1, least), _leaves(slope[cut:], weight[cut:], depth - 1, least)])
    return np.full(len(slope), total / (mass + 1))


def _quadrants(slope: np.ndarray, weight: np.ndarray, least: float) -> tuple[np.ndarray, float]:
    """A tree that cuts the first feature once and both parts by the second, and what it gains."""
    best, gained = np.zeros_like(slope), 0.0
    for cut in range(1, len(slope)):
        rows = [_leaves(slope[part].sum(axis=0), weight[part].sum(axis=0), 1, least) for part in (slice(cut), slice(cut, None))]
        gain = sum(float((step * slope[part].sum(axis=0)).sum()) for step, part in zip(rows, (slice(cut), slice(cut, None))))
        if gain > gained:
            best, gained = np.repeat(np.stack(rows), [cut, len(slope) - cut], axis=0), gain
    return best, gained


@dataclass
class AdditiveModel:
    """``edges`` between the bins of each feature, a table for each, and tables of pairs with edges of their own."""

    bias: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(features), self.bias)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], features[:, k], "right")]
        coarse = [np.searchsorted(x, features[:, k], "right") for k, x in enumerate(self.pair_edges)]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins, method="higher"))


def train(features: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.1) -> AdditiveModel:
    """Fit tables to ``labels`` of 0 and 1.

    Single features are boosted first; the pairs that then explain most of what
    is left get tables too.  Without labels of both kinds every text gets the
    same score.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if not 0 < labels.sum() < len(labels):
        return model
    least = 0.5 + 0.0005 * len(labels)
    width = features.shape[1]
    model.edges = [_edges(features[:, k], BINS) for k in range(width)]
    model.pair_edges = [_edges(features[:, k], PAIR_BINS) for k in range(width)]
    model.tables = [np.zeros(len(x) + 1) for x in model.edges]
    bins = [np.searchsorted(x, features[:, k], "right") for k, x in enumerate(model.edges)]
    coarse = [np.searchsorted(x, features[:, k], "right") for k, x in enumerate(model.pair_edges)]
    total = np.full(len(labels), model.bias)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    def by_pair(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1
        place = coarse[i] * shape[1] + coarse[j]
        return tuple(np.bincount(place, x, shape[0] * shape[1]).reshape(shape) for x in pull())

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            step = rate * _leaves(*(np.bincount(bins[k], x, len(table)) for x in pull()), 2, least)
            table += step
            total += step[bins[k]]
    gains = {pair: _quadrants(*by_pair(*pair), least)[1] for pair in combinations(range(width), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros([len(model.pair_edges[x]) + 1 for x in pair])
    for _ in range(rounds // 4):
        for (i, j), table in model.pairs.items():
            step = rate * _quadrants(*by_pair(i, j), least)[0]
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def with_features(docs: DataFrame, name: str, keep_text: bool = True) -> DataFrame:
    """``docs`` with the features of each whole text in an array column; null texts count as empty."""
    def make():
        def compute(column: pa.Array) -> list:
            rows = np.array([text_features(x) for x in bytes_list(column)], float)
            return [pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))]

        return compute

    return with_text_columns(docs, make, f"{name} array<double>", keep_text)


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, most: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """A model of ``labels(doc_id, quality)``, from the features of at most ``most`` labelled documents."""
    chosen = F.broadcast(chosen_labels(labels, "quality", most, learn_from))
    found = with_features(docs.select("doc_id", "text").join(chosen, "doc_id"), "features", keep_text=False).toArrow()
    features = np.array(found.column("features").to_pylist(), float).reshape(-1, len(FEATURES))
    values = np.array(found.column("label").to_pylist(), float)
    order = np.lexsort([values, *features.T])  # training is repeatable
    return train(features[order], values[order])


def score_quality(docs: DataFrame, model: AdditiveModel, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``quality double``, the probability that a whole text is good; empty texts have one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def compute(column: pa.Array) -> list:
            return [pa.array(shared.value.score(np.array([text_features(x) for x in bytes_list(column)], float)))]

        return compute

    return with_text_columns(docs, make, "quality double", keep_text)
