"""Log-likelihood of whole documents under a gated recurrent language model.

The network reads a text word by word and predicts the next one in two steps:
its class, then the word within the class.  Words that occur often
enough to learn from are told apart within their classes.  All other words fall into classes by
their endings; the network predicts such a class, and the word's count in the
whole training corpus gives its share of it, so every word has a probability,
also one that was never seen.

Word counts cover all training documents, and the network learns from every
word of them by truncated backpropagation, in many tasks side by side whose
weights are averaged.  Training and scoring carry the state from window to
window, so a text of any length counts as a whole.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthqc.llm.texts import bytes_list, free_name, list_array, with_text_columns
from depthqc.session import ensure_checkpoint_dir

#: Ends every text and counts as a token; no word has a space.
END = b" "

#: Words that the network tells apart at least, words in a class, and classes of the other words.
WORDS, CLASS_SIZE, ENDINGS = 1024, 32, 32

#: Times that a further word must occur in a training task, on average, to be told apart.
LEAST_IN_TASK = 20

#: Words whose counts are sent to every task; those of rarer words are joined.
SENT_WORDS = 300_000

#: Width of the state, tokens of a backpropagation window, and of the parts in which long texts are dealt to training tasks.
WIDTH, WINDOW, PART = 16, 16, 1024

#: Tokens of a training task, windows of one step, steps that a task makes at least, and times that weights are averaged.
TASK_TOKENS, STEP_WINDOWS, LEAST_STEPS, ROUNDS = 640_000, 64, 200, 2

#: Texts that are scored side by side, and tokens whose predictions are computed at a time.
SIDE_BY_SIDE, PREDICTED = 1024, 16_384


def tokens_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, and the end."""
    return [*text.lower().split(), END]


def ending_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def count_tokens(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts; a null text has only its end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def told() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in bytes_list(batch.column(0)):
                counts.update(tokens_of(text))
                if len(counts) > 200_000:
                    yield told()
        yield told()

    return docs.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What a task knows of the words: ``number`` by falling count, the end first.

    ``logs`` are log10(count + 0.5); ``places`` number what the network reads
    and predicts: words first, then the classes of other words.
    """

    number: dict[bytes, int]
    logs: np.ndarray
    places: np.ndarray
    ending_logs: np.ndarray
    n_tokens: int
    n_words: int
    classes: int

    @classmethod
    def collect(cls, counts: DataFrame) -> Vocabulary:
        """``counts`` as from ``count_tokens``, stored."""
        n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        sent = counts.where(F.col("word") != F.lit(bytearray(END))).orderBy(F.desc("n"), "word").limit(SENT_WORDS).toArrow()
        ends = counts.where(F.col("word") == F.lit(bytearray(END))).select("n").first()
        words = [END, *sent.column("word").to_pylist()]
        n = np.array([ends.n if ends else 0, *sent.column("n").to_pylist()], np.int64)
        often = int((n[1:] >= LEAST_IN_TASK * max(1, -(-n_tokens // TASK_TOKENS))).sum()) + 1
        known = min(max(WORDS, often), len(words))
        classes = -(-known // CLASS_SIZE)
        ending = F.crc32(F.substring("word", -2, 2)) % ENDINGS
        mass = np.full(ENDINGS, 0.5)
        for row in counts.groupBy(ending.alias("ending")).agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
            mass[row.ending] += row.mass
        places = np.arange(len(words), dtype=np.int32)
        places[known:] = [classes * CLASS_SIZE + ending_class(x) for x in words[known:]]
        for word, count in zip(words[: known], n.tolist()):
            if count:
                mass[ending_class(word)] -= count + 0.5
        return cls(dict(zip(words, range(len(words)))), np.log10(n + 0.5), places, np.log10(np.maximum(mass, 0.5)), n_tokens, n_words, classes)

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Places and numbers (-1: not sent) of a text's tokens, and the words that were not sent."""
        words = tokens_of(text)
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int32, len(words))
        places = self.places[numbers]
        missing = np.flatnonzero(numbers < 0).tolist()
        others = [words[k] for k in missing]
        places[missing] = [self.classes * CLASS_SIZE + ending_class(x) for x in others]
        return places, numbers, others


class Network:
    """A gated recurrent unit over word places, with an output softmax of classes and words within."""

    def __init__(self, classes: int, values: np.ndarray | None = None):
        self.classes = classes
        inputs = classes * CLASS_SIZE + ENDINGS
        self.shapes = {
            "reads": (inputs, 3 * WIDTH), "turns": (WIDTH, 3 * WIDTH), "class_weights": (WIDTH, classes + ENDINGS), "class_bias": (classes + ENDINGS,),
            "word_weights": (classes, WIDTH, CLASS_SIZE), "word_bias": (classes, CLASS_SIZE)}
        sizes = np.cumsum([0, *(int(np.prod(x)) for x in self.shapes.values())])
        self.values = np.zeros(sizes[-1], np.float32) if values is None else values.astype(np.float32)
        self.parts = {name: self.values[a:b].reshape(shape) for (name, shape), a, b in zip(self.shapes.items(), sizes, sizes[1:])}
        self.__dict__.update(self.parts)

    @classmethod
    def begin(cls, known: Vocabulary) -> Network:
        """Random small weights; biases that predict words by their counts."""
        net, rng = cls(known.classes), np.random.default_rng(5)
        for name in ("reads", "turns"):
            net.parts[name][:] = rng.normal(0, 0.1, net.shapes[name])
        counts = np.zeros(net.classes * CLASS_SIZE)
        n = np.count_nonzero(known.places < len(counts))
        counts[:n] = 10 ** known.logs[:n]
        counts = counts.reshape(net.word_bias.shape)
        net.word_bias[:] = np.log(np.maximum(counts, 1e-9))
        net.class_bias[:] = np.log(np.concatenate([counts.sum(axis=1), 10**known.ending_logs]))
        net.class_bias -= net.class_bias.max()
        net.word_bias -= net.word_bias.max(axis=1, keepdims=True)
        return net

    def step(self, state: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and the gates and candidate that it was made from."""
        x, turned = self.reads[places], state @ self.turns
        gates = np.tanh((x[:, : 2 * WIDTH] + turned[:, : 2 * WIDTH]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
        keep, reset = gates[:, :WIDTH], gates[:, WIDTH:]
        new = np.tanh(x[:, 2 * WIDTH :] + reset * turned[:, 2 * WIDTH :])
        return new + keep * (state - new), keep, reset, new, turned[:, 2 * WIDTH :]

    def predict(self, states: np.ndarray, places: np.ndarray, slopes: Network | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each place after its state; with ``slopes``, gradients are added there and
        the gradients of the states returned."""
        target = np.where(places < self.classes * CLASS_SIZE, places // CLASS_SIZE, places - self.classes * (CLASS_SIZE - 1)).astype(np.int16)
        rows = np.arange(len(places))

        def softmax(logits: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            logits -= logits.max(axis=1, keepdims=True)
            at = logits[rows[: len(wanted)], wanted]
            chances = np.exp(logits, out=logits)
            total = chances.sum(axis=1)
            return at - np.log(total), total

        logits = states @ self.class_weights + self.class_bias
        logs, total = softmax(logits, target)
        pulled = None
        if slopes is not None:
            logits /= -total[:, None]
            logits[rows, target] += 1
            slopes.class_weights += states.T @ logits
            slopes.class_bias += logits.sum(axis=0)
            pulled = logits @ self.class_weights.T
        order = np.argsort(target, kind="stable")
        ends = np.searchsorted(target[order], np.arange(self.classes + 1))
        for k in np.flatnonzero(np.diff(ends)).tolist():
            at = order[ends[k] : ends[k + 1]]
            here, wanted = states[at], places[at] - k * CLASS_SIZE
            logits = here @ self.word_weights[k] + self.word_bias[k]
            within, total = softmax(logits, wanted)
            logs[at] += within
            if slopes is not None:
                logits /= -total[:, None]
                logits[rows[: len(at)], wanted] += 1
                slopes.word_weights[k] += here.T @ logits
                slopes.word_bias[k] += logits.sum(axis=0)
                pulled[at] += logits @ self.word_weights[k].T
        return logs, pulled

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of the places of each whole text, each ending with the end."""
        found = np.zeros(len(texts))
        by_length = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
        for group in (by_length[k : k + SIDE_BY_SIDE] for k in range(0, len(texts), SIDE_BY_SIDE)):
            sizes = np.array([len(texts[k]) for k in group])
            flat, begin = np.concatenate([texts[k] for k in group]), np.cumsum(sizes) - sizes
            open_ = len(group) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), "right")
            state, places = np.zeros((len(group), WIDTH), np.float32), np.zeros(len(group), np.int32)
            held, logs, size = [], np.zeros(len(group)), 0
            for at, n in enumerate(open_.tolist()):
                state, *_ = self.step(state[:n], places[:n])
                places = flat[begin[:n] + at]
                held.append((state, places))
                size += n
                if size >= PREDICTED or at == len(open_) - 1:
                    states, wanted = (np.concatenate(x) for x in zip(*held))
                    text = np.concatenate([np.arange(len(x)) for _, x in held])
                    logs += np.bincount(text, self.predict(states, wanted)[0], len(group))
                    held, size = [], 0
            found[group] = logs / np.log(10)
        return found


def text_parts(net: Network, texts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """All parts of texts given by their places, and the state of ``net`` at the beginning of each.

    The first place of a part is only read: it is the end before a text, or the last place of the part before.
    """
    texts = [np.append(np.int32(0), x) for x in texts]
    states = [np.zeros((-(-(len(x) - 1) // PART), WIDTH), np.float32) for x in texts]
    going = sorted(range(len(texts)), key=lambda k: -len(states[k]))
    state = np.zeros((len(texts), WIDTH), np.float32)
    for part in range(1, max(map(len, states), default=0)):
        going = [k for k in going if len(states[k]) > part]
        state = state[: len(going)]
        for places in np.stack([texts[k][(part - 1) * PART : part * PART] for k in going], axis=1):
            state, *_ = net.step(state, places)
        for k, reached in zip(going, state):
            states[k][part] = reached
    parts = [x[k * PART : (k + 1) * PART + 1] for x, begun in zip(texts, states) for k in range(len(begun))]
    return parts, np.concatenate([np.zeros((0, WIDTH), np.float32), *states])


def train(net: Network, parts: list[np.ndarray], states: np.ndarray, rate: float = 0.1) -> int:
    """Fit ``net`` in place to all places of ``parts``, which begin in ``states``.

    A step takes the next window of some parts side by side; where a part ends,
    another one begins.  Parts are gone over more than once if they are few.
    Returns the steps made.
    """
    sizes = np.array([-(-(len(x) - 1) // WINDOW) for x in parts])
    ends = np.cumsum(sizes)
    windows = np.full((ends[-1], WINDOW + 1), -1, np.int32)  # -1 behind the last place
    for part, size, end in zip(parts, sizes, ends):
        row = np.full(size * WINDOW + 1, -1, np.int32)
        row[: len(part)] = part
        windows[end - size : end, :-1] = row[:-1].reshape(size, WINDOW)
        windows[end - size : end, -1] = row[WINDOW::WINDOW]
    rng, seen, steps = np.random.default_rng(11), Network(net.classes), 0
    seen.values += 1e-3
    while steps < LEAST_STEPS:
        waiting = rng.permutation(len(parts))
        begun, waiting = waiting[:STEP_WINDOWS], waiting[STEP_WINDOWS:]
        at, end, state = (ends - sizes)[begun], ends[begun], states[begun]
        while len(at):
            state = _train_window(net, seen, windows[at], state, rate)
            steps += 1
            at = at + 1
            over = np.flatnonzero(at == end)
            begun, waiting = waiting[: len(over)], waiting[len(over) :]
            free, over = over[: len(begun)], over[len(begun) :]
            at[free], end[free], state[free] = (ends - sizes)[begun], ends[begun], states[begun]
            at, end, state = np.delete(at, over), np.delete(end, over), np.delete(state, over, axis=0)
    return steps


def window_slopes(net: Network, window: np.ndarray, state: np.ndarray) -> tuple[Network, np.ndarray, np.ndarray]:
    """Gradients of a window's log-likelihood, the rows of ``reads`` that have one, and the state behind it."""
    slopes, trace = Network(net.classes), []
    for k in range(window.shape[1] - 1):
        before = state
        state, keep, reset, new, turned = net.step(before, np.maximum(window[:, k], 0))
        trace.append((before, keep, reset, new, turned, state))
    there = window[:, 1:].T >= 0
    pulled = np.zeros((*there.shape, WIDTH), np.float32)
    pulled[there] = net.predict(np.stack([x[-1] for x in trace])[there], window[:, 1:].T[there], slopes)[1]
    back, read = np.zeros_like(state), []
    for (before, keep, reset, new, turned, _), pull in zip(reversed(trace), pulled[::-1]):
        back = back + pull
        to_new = back * (1 - keep) * (1 - new**2)
        to_gates = np.concatenate([back * (before - new) * keep * (1 - keep), to_new * turned * reset * (1 - reset)], axis=1)
        read.append(np.concatenate([to_gates, to_new], axis=1))
        to_turned = np.concatenate([to_gates, to_new * reset], axis=1)
        slopes.turns += before.T @ to_turned
        back = back * keep + to_turned @ net.turns.T
    places = np.maximum(window[:, :-1].T[::-1].ravel(), 0)
    order = np.argsort(places, kind="stable")
    rows, first = np.unique(places[order], return_index=True)
    slopes.reads[rows] = np.add.reduceat(np.concatenate(read)[order], first)
    return slopes, rows, state


def _train_window(net: Network, seen: Network, window: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
    """One Adagrad step on the steps of a window; returns the state behind it."""
    slopes, rows, state = window_slopes(net, window, state)
    rest = slice(net.reads.size, None)
    for value, slope, held, at in ((net.reads, slopes.reads, seen.reads, rows), (net.values, slopes.values, seen.values, rest)):
        held[at] += slope[at] ** 2
        value[at] += rate * slope[at] / np.sqrt(held[at])
    return state


def _average(trained: DataFrame, size: int) -> np.ndarray:
    """Mean of the weights of all tasks, which come in blocks ``(block, weight, total)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for block, weight, total in zip(*(batch.column(k).to_pylist() for k in range(3))):
                held = sums.setdefault(block, [0.0, 0.0])
                held[0] += weight
                held[1] = held[1] + np.frombuffer(total, np.float64)
        yield pa.RecordBatch.from_arrays([
            pa.array(sums.keys(), pa.int32()), pa.array([(total / weight).tobytes() for weight, total in sums.values()], pa.binary())], names=["block", "mean"])

    rows = trained.repartition("block").mapInArrow(run, "block int, mean binary").collect()
    return np.concatenate([np.frombuffer(x.mean, np.float64) for x in sorted(rows, key=lambda x: x.block)])[:size]


def learn(docs: DataFrame, known: Vocabulary) -> Network:
    """A network that has learned from all tokens of the texts of ``docs``, which ``known`` has counted."""
    spark = docs.sparkSession
    words = spark.sparkContext.broadcast(known)
    tasks = -(-known.n_tokens // TASK_TOKENS)
    net = Network.begin(known)
    for _ in range(ROUNDS if tasks else 0):
        shared = spark.sparkContext.broadcast((net.classes, net.values))

        def cut(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            before = Network(*shared.value)
            for batch in batches:
                parts, states = text_parts(before, [words.value.read(x)[0] for x in bytes_list(batch.column(0))])
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in y], pa.binary()) for y in (parts, states)], names=["places", "state"])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            parts, states = [], []
            for batch in batches:
                parts += [np.frombuffer(x, np.int32) for x in batch.column(0).to_pylist()]
                states += [np.frombuffer(x, np.float32) for x in batch.column(1).to_pylist()]
            if parts:
                own = Network(*shared.value)
                train(own, parts, np.stack(states))
                weight = float(sum(map(len, parts)) - len(parts))
                blocks = np.array_split(own.values.astype(np.float64) * weight, -(-len(own.values) // 4096))
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(len(blocks)), pa.int32()), pa.array([weight] * len(blocks)), pa.array([x.tobytes() for x in blocks], pa.binary())],
                    names=["block", "weight", "total"])

        dealt = docs.select("text").mapInArrow(cut, "places binary, state binary").repartition(tasks)
        net = Network(net.classes, _average(dealt.mapInArrow(run, "block int, weight double, total binary"), len(net.values)))
    return net


def score_documents(docs: DataFrame, training: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with the log10 probability of each whole text under a model of the texts of ``training``.

    ``score`` is the network's, ``base_score`` that of word counts alone;
    ``n_tokens`` counts the words and the end, ``n_known`` those that
    ``training`` has, and ``train_tokens`` all of its tokens.  A null or empty
    text is an end.  Without training texts only the end's score is left to tell.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counts = count_tokens(training).checkpoint()
    known = Vocabulary.collect(counts)
    shared = spark.sparkContext.broadcast((known, learn(training, known)))
    columns = "n_tokens bigint, n_known bigint, base_score double, score double"
    row = free_name(docs, "row")
    rare = free_name(docs, "rare")

    def make():
        words, net = shared.value
        by_counts = np.log10(words.n_tokens + 0.5 * (words.n_words + 1))
        from_counts, first_ending = words.logs > np.log10(0.6), words.classes * CLASS_SIZE

        def compute(column: pa.Array) -> list:
            texts, figures, others = [], [], []
            for text in bytes_list(column):
                places, numbers, missing = words.read(text)
                sent = numbers[numbers >= 0]
                logs = words.logs[sent]
                ending = places[places >= first_ending] - first_ending
                shares = logs[words.places[sent] >= first_ending].sum() - words.ending_logs[ending].sum()
                texts.append(places)
                figures.append((len(places), int(from_counts[sent].sum()), logs.sum() - len(places) * by_counts, shares))
                others.append(list(Counter(missing).items()))
            n, n_known, base, shares = (np.array(x) for x in zip(*figures))
            listed = pa.StructArray.from_arrays([
                pa.array([w for x in others for w, _ in x], pa.binary()), pa.array([t for x in others for _, t in x], pa.int32())], names=["word", "times"])
            offsets = np.cumsum([0, *map(len, others)]).astype(np.int32)
            return [pa.array(n), pa.array(n_known), pa.array(base), pa.array(shares + net.score(texts)), pa.ListArray.from_arrays(pa.array(offsets), listed)]

        return compute

    scored = with_text_columns(docs, make, f"{columns}, {rare} array<struct<word: binary, times: int>>", keep_text, whole_batches=True)
    scored = scored.withColumn(row, F.monotonically_increasing_id()).checkpoint()
    # rarer words take their counts from the whole table
    listed = scored.select(F.col(row).alias("of"), F.explode(rare).alias("rare")).select("of", "rare.*")
    added = listed.join(counts, "word", "left").groupBy("of").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("logs"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"))
    added = added.select(F.struct("*").alias(rare))
    scored = scored.drop(rare).join(added, F.col(row) == F.col(f"{rare}.of"), "left")
    more, more_known = F.coalesce(f"{rare}.logs", F.lit(0.0)), F.coalesce(f"{rare}.known", F.lit(0))
    return scored.withColumns({
        "n_known": F.col("n_known") + more_known, "base_score": F.col("base_score") + more, "score": F.col("score") + more,
        "train_tokens": F.lit(known.n_tokens).cast("bigint")}).drop(row, rare)
