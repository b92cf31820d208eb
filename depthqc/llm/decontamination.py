"""Documents that hold items of a benchmark, found with a BM25 index of the items.

Every passage of every document is a query.  The index answers with all items
above a score by block-max WAND: upper bounds of each term, and of each block
of a term's postings, rule out items before they are scored.  What is found is
verified: the passage must hold the item's question and its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from depthqc.llm.texts import bytes_list, free_name, with_text_columns

#: Items in one index at most: each index is broadcast, and more items are searched for in further passes.
INDEXED_ITEMS = 20_000

#: Postings of a term that share an upper bound, and neighbouring items that share one in the first look at a passage.
BLOCK, NEIGHBOURS = 16, 4

#: Scores of neighbouring items in passages that are looked at together.
LOOKED_UP = 2_000_000

_K1, _B = 1.2, 0.75
_WORD_BYTES = bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256))
_CLEAN = bytes(y if (y := x + 32 if 65 <= x <= 90 else x) in _WORD_BYTES else 32 for x in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z), without ASCII punctuation."""
    return text.translate(_CLEAN).split()


def question_and_answer(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """An item's last sentence is its answer; an item of one sentence has no separate answer."""
    sentences = [x for x in re.split(rb"[.?!\n]+", text) if words_of(x)]
    return words_of(b" ".join(sentences[:-1] or sentences)), words_of(sentences[-1]) if len(sentences) > 1 else []


def step_of(words: int) -> int:
    """The least power of two that is no less than an item's number of words: its passages follow from its own length alone."""
    return 1 << max(0, words - 1).bit_length()


def _triples(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(words, words[1:], words[2:])) or {tuple(words)}


@dataclass
class ItemIndex:
    """Postings by term of items of similar length, with scores as shares of an item's score for its own text.

    Passages are twice ``step`` words long and start every ``step`` words.  No
    item is longer than a step, so a copy of it lies in one of them as a whole.
    """

    threshold: float
    step: int
    terms: dict[bytes, int]
    items: list[list[int]] = field(default_factory=list)
    scores: list[list[float]] = field(default_factory=list)
    blocks: list[list[float]] = field(default_factory=list)
    bounds: np.ndarray = field(default_factory=lambda: np.zeros(1))
    near: tuple[np.ndarray, ...] = ()
    questions: list[set] = field(default_factory=list)
    answers: list[set] = field(default_factory=list)
    n_texts: int = 0

    @classmethod
    def build(
        cls, texts: list[bytes], threshold: float, n_items: int, mean_words: float, found_in: dict[bytes, int], terms: dict[bytes, int] | None = None,
    ) -> ItemIndex:
        """``n_items``, ``mean_words`` and ``found_in`` (items by term) are those of the whole benchmark.

        ``terms`` numbers all words that occur in a text, from 0; indexes may share it."""
        split = [words_of(x) for x in texts]
        if terms is None:
            terms = {w: k for k, w in enumerate(sorted(set().union(*split)))}
        index = cls(threshold, step_of(max(map(len, split), default=0)), terms, n_texts=len(texts))
        index.items, index.scores = ([[] for _ in terms] for _ in range(2))
        for item, (text, words) in enumerate(zip(texts, split)):
            question, answer = question_and_answer(text)
            index.questions.append(_triples(question) if words else set())
            index.answers.append(set(answer))
            weight = {
                w: np.log(1 + (n_items - found_in[w] + 0.5) / (found_in[w] + 0.5)) * (tf := words.count(w)) * (_K1 + 1)
                / (tf + _K1 * (1 - _B + _B * len(words) / mean_words)) for w in sorted(set(words))}
            own = sum(weight.values())
            for word, score in weight.items():
                index.items[terms[word]].append(item)
                index.scores[terms[word]].append(score / own)
        index.blocks = [[max(x[i : i + BLOCK]) for i in range(0, len(x), BLOCK)] for x in index.scores]
        index.bounds = np.array([*(max(x, default=0.0) for x in index.scores), 0.0])  # the last one is for words of no item
        # (term, group of neighbours) by term, each with the greatest score of the term in the group
        many = [len(x) for x in index.items]
        key = np.repeat(np.arange(len(many)), many) * len(texts) + np.concatenate([np.empty(0, np.int64), *index.items]).astype(np.int64) // NEIGHBOURS
        key, first = np.unique(key, return_index=True)
        most = np.maximum.reduceat(np.concatenate(index.scores), first) if len(first) else np.empty(0)
        index.near = np.searchsorted(key, np.arange(len(many) + 1) * len(texts)), key % max(1, len(texts)), most
        return index

    def promising(self, terms: np.ndarray, passages: int) -> np.ndarray:
        """Passages of a text in which some group of neighbouring items could reach the threshold."""
        known = np.flatnonzero(terms >= 0)
        part, n = known // self.step, len(self.items)
        pairs = np.unique(np.concatenate([part * n + terms[known], (part - 1) * n + terms[known]]))  # a passage has two parts
        pairs = pairs[(pairs >= 0) & (pairs < passages * n)]
        begin, group, most = self.near
        term, groups = pairs % n, -(-self.n_texts // NEIGHBOURS)
        many = begin[term + 1] - begin[term]
        at = np.repeat(begin[term] - np.cumsum(many) + many, many) + np.arange(many.sum())
        sums = np.bincount(np.repeat(pairs // n * groups, many) + group[at], most[at], passages * groups)
        return np.flatnonzero(sums.reshape(passages, groups).max(axis=1) >= self.threshold - 1e-6)

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items whose score for these different terms reaches the threshold."""
        least, found = self.threshold - 1e-9, []
        items, scores, blocks, bounds = self.items, self.scores, self.blocks, self.bounds.tolist()
        open_ = [[items[t][0], t, 0] for t in terms if items[t]]  # next item, term, place in its postings

        def advance(cursor: list, item: int) -> None:
            postings = items[cursor[1]]
            cursor[2] = bisect_left(postings, item, cursor[2])
            cursor[0] = postings[cursor[2]] if cursor[2] < len(postings) else -1

        while open_:
            open_.sort()
            total, pivot = 0.0, -1
            for k, (_, term, _) in enumerate(open_):
                total += bounds[term]
                if total >= least:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = open_[pivot][0]
            while pivot + 1 < len(open_) and open_[pivot + 1][0] == item:
                pivot += 1
            total, stop = 0.0, open_[pivot + 1][0] if pivot + 1 < len(open_) else 1 << 60
            for _, term, place in open_[: pivot + 1]:
                place = bisect_left(items[term], item, place)
                if place < len(items[term]):
                    block = place // BLOCK
                    total += blocks[term][block]
                    stop = min(stop, items[term][min((block + 1) * BLOCK, len(items[term])) - 1] + 1)
            if total >= least:
                stop = item + 1
                score = 0.0
                for cursor in open_[: pivot + 1]:
                    advance(cursor, item)
                    if cursor[0] == item:
                        score += scores[cursor[1]][cursor[2]]
                if score >= least:
                    found.append((item, score))
            for cursor in open_[: pivot + 1]:
                if 0 <= cursor[0] < stop:
                    advance(cursor, stop)
            open_ = [x for x in open_ if x[0] >= 0]
        return found

    def leaks(self, words: list[bytes], terms: np.ndarray, question_share: float, answer_share: float) -> dict[int, tuple[float, float, float]]:
        """``{item: (score, share of the question, share of the answer)}`` of the best passage for each item.

        ``terms`` has the number of each word, or -1."""
        step, found = self.step, {}
        passages = max(1, -(-len(words) // step) - 1)
        at_a_time = max(1, LOOKED_UP // max(1, self.n_texts // NEIGHBOURS))
        for first in range(0, passages, at_a_time):
            many = min(at_a_time, passages - first)
            for k in self.promising(terms[first * step : (first + many + 1) * step], many).tolist():
                part = slice((first + k) * step, (first + k + 2) * step)
                if hits := self.search(sorted(set(terms[part].tolist()) - {-1})):
                    passage = words[part]
                    triples, single = _triples(passage) | set(zip(passage, passage[1:])) | {(w,) for w in passage}, set(passage)
                    for item, score in hits:
                        question = len(self.questions[item] & triples) / len(self.questions[item])
                        answer = len(self.answers[item] & single) / len(self.answers[item]) if self.answers[item] else 1.0
                        if question >= question_share and answer >= answer_share:
                            found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, question, answer))
        return found


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, question_share: float = 0.5, answer_share: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with ``leaks``, the items of ``benchmark(item_id, text)`` that each document holds.

    A leak has the item's id, its BM25 score as a share of the score of the
    item's own text, and the shares of its question (by three-word sequences)
    and of its answer (by words) in the passage.  Items without words are
    never found; null and empty texts hold none.  Repeated items are each told.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spark = docs.sparkSession
    kind = benchmark.schema["item_id"].dataType.simpleString()
    id_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    leak = f"leaks array<struct<item_id: {kind}, score: double, question: double, answer: double>>"

    def count_words(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                if words:
                    terms = sorted(set(words))
                    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), pa.array([len(words)] + [0] * (len(terms) - 1), pa.int64()), pa.array([1] + [0] * (len(terms) - 1), pa.int64())], names=["term", "words", "items"])

    counted = items.select("text").mapInArrow(count_words, "term binary, words bigint, items bigint").groupBy("term").agg(
        F.count(F.lit(1)).alias("found_in"), F.sum("words").alias("words"), F.sum("items").alias("items")).checkpoint()
    n_items, n_words = counted.agg(F.sum("items"), F.sum("words")).first()
    parts = -(-(n_items or 0) // INDEXED_ITEMS)
    found = docs.drop("leaks").withColumn("leaks", F.array().cast(leak.removeprefix("leaks ")))
    if not parts:
        return found if keep_text else found.drop("text")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        terms = spark.createDataFrame([(w,) for w in sorted({w for x in rows for w in words_of(bytes(x.text))})], "term binary")
        known = {bytes(x.term): x.found_in for x in counted.join(F.broadcast(terms), "term").collect()}
        number = {w: k for k, w in enumerate(known)}
        by_step: dict[int, list] = {}
        for x in rows:
            if words := words_of(bytes(x.text)):
                by_step.setdefault(step_of(len(words)), []).append(x)
        shared = spark.sparkContext.broadcast((number, [
            (ItemIndex.build([bytes(x.text) for x in some], threshold, n_items, n_words / n_items, known, number), [x.item_id for x in some])
            for some in by_step.values()]))

        def make(shared=shared):
            number, indexes = shared.value
            struct = pa.list_(pa.struct([("item_id", id_type), ("score", pa.float64()), ("question", pa.float64()), ("answer", pa.float64())]))

            def leaks(text: bytes) -> list[dict]:
                words = words_of(text)
                terms = np.fromiter((number.get(w, -1) for w in words), np.int64, len(words))
                found = [(ids[k], *shares) for index, ids in indexes for k, shares in index.leaks(words, terms, question_share, answer_share).items()]
                return [dict(zip(("item_id", "score", "question", "answer"), x)) for x in sorted(found, key=lambda x: (x[0] is None, x))]

            return lambda column: [pa.array(map(leaks, bytes_list(column)), struct)]

        before = free_name(found, "leaks_before")
        found = with_text_columns(found.withColumnRenamed("leaks", before), make, leak, keep_text or part < parts - 1)
        found = found.withColumn("leaks", F.concat(before, "leaks")).drop(before)
    return found
