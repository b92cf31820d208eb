"""Toxic documents and their offending sentences, learned from document labels.

A document is a bag of sentences.  Each sentence gets a probability from its
words, and the document is toxic unless every sentence is clean (noisy-or).
Only the documents' labels are needed to train this, and what the model makes
of single sentences then tells where the offence lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthqc.llm.samples import chosen_labels
from depthqc.llm.texts import bytes_list, list_array, with_text_columns

#: Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 12_000

_ENDS = b".!?\n"
_LETTERS = bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256))
_CLEAN = bytes(10 if x in _ENDS else y if (y := x + 32 if 65 <= x <= 90 else x) in _LETTERS else 32 for x in range(256))

#: Hashed features, words that a task remembers, and documents that a feature must occur in.
FEATURES, REMEMBERED_WORDS, LEAST_DOCUMENTS = 1 << 20, 500_000, 3

#: Features whose weights are summed at a time.
SUMMED_AT_A_TIME = 1_000_000


def word_features(word: bytes) -> tuple[int, ...]:
    """A word, and its beginnings, which inflected and compound forms share."""
    return tuple({xxhash.xxh32_intdigest(x, 11) % FEATURES for x in (word, word[:4] + b"*", word[:5] + b"*", word[:7] + b"*")})


@dataclass
class SentenceModel:
    bias: float
    weights: dict[int, float]


@dataclass
class LabelledSentences:
    """Documents' labels and number of sentences, and all sentences' sizes and hashed features in a row."""

    labels: np.ndarray
    sentences: np.ndarray
    sizes: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], labels: list[int]) -> LabelledSentences:
        sizes, features = sentence_features(texts)
        return cls(np.array(labels), np.array([len(x) for x in sizes], int), *(np.concatenate([np.empty(0, np.int32), *x]) for x in (sizes, features)))


def sentence_features(texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The size of each sentence with a word and the sentences' features in a row, for each text."""
    known: dict[bytes, tuple[int, ...]] = {}
    sizes, features = [], []
    for text in texts:
        rows = []
        for sentence in text.translate(_CLEAN).split(b"\n"):
            if words := set(sentence.split()):
                rows.append({f for w in words for f in (known.get(w) or known.setdefault(w, word_features(w)))})
        sizes.append(np.fromiter(map(len, rows), np.int32, len(rows)))
        features.append(np.fromiter((f for row in rows for f in sorted(row)), np.int32, int(sizes[-1].sum())))
    return sizes, features


def _sums(group: np.ndarray, value_of: np.ndarray, item: np.ndarray, n: int) -> np.ndarray:
    """The sum of ``value_of[item]`` for each of ``n`` groups, with little memory beside the arrays."""
    total = np.zeros(n)
    for k in range(0, len(group), SUMMED_AT_A_TIME):
        part = slice(k, k + SUMMED_AT_A_TIME)
        total += np.bincount(group[part], value_of[item[part]], n)
    return total


def train(sample: LabelledSentences, steps: int = 150, rate: float = 0.25, sparsity: float = 2e-5) -> SentenceModel:
    """Fit sentence weights to document labels by gradient steps on the noisy-or's likelihood.

    ``sparsity`` takes weights that the labels don't support back to zero.
    Without documents of both labels, or without words, the model gives every
    sentence the same low or high probability.
    """
    labels = sample.labels > 0
    if not labels.any() or labels.all():
        return SentenceModel(20.0 if len(labels) and labels.all() else -20.0, {})
    if not len(sample.features):
        return SentenceModel(-20.0, {})
    owner = np.repeat(np.arange(len(labels)), sample.sentences)
    documents = np.zeros(FEATURES, np.int32)
    ends = np.cumsum(np.bincount(owner, sample.sizes, len(labels)).astype(np.int64))
    for begin, end in zip(np.append(0, ends), ends):
        documents[np.unique(sample.features[begin:end])] += 1
    often = documents >= LEAST_DOCUMENTS
    used = often[sample.features]
    sentence = np.repeat(np.arange(len(owner), dtype=np.int32), sample.sizes)[used]
    feature = (np.cumsum(often) - 1).astype(np.int32)[sample.features[used]]
    del used
    n = int(often.sum())
    weights, bias = np.zeros(n), -5.0
    mean, spread, mean_b, spread_b = np.zeros(n), np.zeros(n), 0.0, 0.0
    for step in range(1, steps + 1):
        score = bias + _sums(sentence, weights, feature, len(owner))
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(labels)))
        pull = np.where(labels, clean / np.maximum(1 - clean, 1e-9), -1.0)
        slope = pull[owner] * chance / len(labels)
        grad, grad_b = _sums(feature, slope, sentence, n), slope.sum()
        mean, spread = 0.9 * mean + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
        mean_b, spread_b = 0.9 * mean_b + 0.1 * grad_b, 0.99 * spread_b + 0.01 * grad_b**2
        size = rate / (np.sqrt(spread / (1 - 0.99**step)) + 1e-5)
        weights += size * mean / (1 - 0.9**step)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - size * sparsity, 0)
        bias += rate * mean_b / (1 - 0.9**step) / (np.sqrt(spread_b / (1 - 0.99**step)) + 1e-5)
    kept = np.flatnonzero(weights)
    return SentenceModel(float(bias), dict(zip(np.flatnonzero(often)[kept].tolist(), weights[kept].tolist())))


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, most: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """A model of ``labels(doc_id, toxic)``, from the sentences of at most ``most`` labelled documents.

    Sentences become numbers where the texts are; only these reach the driver.
    """
    chosen = F.broadcast(chosen_labels(labels, "toxic", most, learn_from))

    def make():
        def compute(column: pa.Array) -> list:
            return [list_array(np.concatenate(x), map(len, x)) for x in sentence_features(bytes_list(column))]

        return compute

    found = with_text_columns(docs.select("doc_id", "text").join(chosen, "doc_id"), make, "sizes array<int>, features array<int>", keep_text=False)
    found = found.orderBy("doc_id", F.xxhash64("features", "sizes")).toArrow()  # training is repeatable
    sizes, features = (
        np.concatenate([np.empty(0, np.int32), *(x.flatten().to_numpy() for x in found.column(name).chunks)]) for name in ("sizes", "features"))
    sentences = np.concatenate([np.empty(0, np.int64), *(np.diff(x.offsets.to_numpy()) for x in found.column("sizes").chunks)])
    values = found.column("label").to_numpy()
    del found
    return train(LabelledSentences(values, sentences, sizes, features))


class _WordWeights(dict):
    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        weight = self[word] = sum(self.weights.get(x, 0.0) for x in word_features(word))
        return weight


def score_toxicity(docs: DataFrame, model: SentenceModel, keep_text: bool = True, locate_from: float = 0.5) -> DataFrame:
    """``docs`` with ``toxicity double`` and the ``offending`` sentences.

    ``offending`` has the byte places of each sentence of probability
    ``locate_from`` or more.  A null or empty text, which has no sentence, scores
    what the model gives a sentence without known words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        bias, weight = shared.value.bias, _WordWeights(shared.value.weights).__getitem__

        def compute(column: pa.Array) -> list:
            scores, sizes, counts = [], [], []
            for text in bytes_list(column):
                parts = text.translate(_CLEAN).split(b"\n")
                found = [sum(map(weight, set(x.split()))) for x in parts]
                scores += found
                sizes += map(len, parts)
                counts.append(len(found))
            chance = 1 / (1 + np.exp(-np.clip(bias + np.array(scores, float), -30, 30)))
            text = np.repeat(np.arange(len(counts)), counts)
            clean = np.exp(np.bincount(text, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(counts)))
            end = np.cumsum(np.array(sizes, np.int64) + 1)
            first = np.cumsum(counts) - counts
            begin = end - sizes - 1
            begin, end = begin - begin[first][text], end - 1 - begin[first][text]
            bad = np.flatnonzero(chance >= locate_from)
            places = pa.StructArray.from_arrays([pa.array(begin[bad]), pa.array(end[bad]), pa.array(chance[bad])], names=["begin", "end", "chance"])
            offsets = np.concatenate([[0], np.cumsum(np.bincount(text[bad], minlength=len(counts)))]).astype(np.int32)
            return [pa.array(1 - clean), pa.ListArray.from_arrays(pa.array(offsets), places)]

        return compute

    return with_text_columns(docs, make, "toxicity double, offending array<struct<begin: bigint, end: bigint, chance: double>>", keep_text)
