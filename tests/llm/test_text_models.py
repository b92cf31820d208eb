"""Trained operators: held-out accuracy, probabilities that add up, and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from depthqc.llm import additive_quality, language_filters, recurrent_model, toxicity
from depthqc.llm.samples import chosen_labels
from tests.llm.conftest import odd_rows, prose


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    langs = ["en", "de", "fr"]
    rows = [(k, prose(langs[k % 3], 60, k), langs[k % 3]) for k in range(240)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    known = language_filters.learn_languages(docs.where("doc_id < 150"))
    found = language_filters.identify_languages(docs.where("doc_id >= 150"), known).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.lang_score <= 1 for r in found)
    odd = language_filters.identify_languages(odd_docs, known).collect()
    assert len(odd) == len(odd_rows())
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) for r in odd)
    nothing = language_filters.identify_languages(odd_docs, language_filters.learn_languages(no_docs)).collect()
    assert {(r.lang_pred, r.lang_score) for r in nothing} == {("und", 0.0)}


def test_more_than_eight_languages_share_a_filter():
    grams = np.arange(11 * 50, dtype=np.uint64) * np.uint64(1_000_003)
    known = language_filters.LanguageFilter.build([f"l{k}" for k in range(11)], np.repeat(np.arange(11), 50), grams)
    covered = known.covered(grams, np.arange(50, 551, 50))
    assert covered.argmax(axis=1).tolist() == list(range(11)) and covered.max() <= 1


def _toxic_rows(n: int) -> list[tuple]:
    """Made-up documents, a third of which hold one insulting sentence."""
    rng, rows = random.Random(4), []
    for k in range(n):
        sentences = [prose("en", 9, 1000 * k + j) for j in range(rng.randint(3, 8))]
        if k % 3 == 0:
            sentences.insert(rng.randrange(len(sentences)), f"the {rng.choice(['idiot', 'moron', 'scum'])} wher on.")
        rows.append((k, " ".join(sentences), int(k % 3 == 0)))
    return rows


def test_toxic_documents_and_their_sentences(spark, odd_docs):
    rows = _toxic_rows(400)
    docs = spark.createDataFrame(rows[:300], "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.lit(True))
    apart = toxicity.train(toxicity.LabelledSentences.of([text.encode() for _, text, _ in rows[:300]], [label for _, _, label in rows[:300]]))
    assert apart == model
    found = toxicity.score_toxicity(spark.createDataFrame(rows[300:], "doc_id bigint, text string, label int"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == r.label for r in found]) > 0.95
    for r in found:
        for place in r.offending:
            sentence = r.text.encode()[place.begin : place.end].decode()
            assert any(w in sentence for w in ("idiot", "moron", "scum"))
    odd = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r.toxicity < 0.5 for r in odd)
    for texts, labels in (([], []), ([b"a"], [1]), ([b"", b""], [0, 1])):
        few = toxicity.train(toxicity.LabelledSentences.of(texts, labels))
        assert toxicity.score_toxicity(odd_docs, few).count() == len(odd_rows())
    from_odd = toxicity.learn_toxicity(odd_docs, odd_docs.select("doc_id", (F.col("row") % 2).alias("toxic")), F.lit(True))
    assert toxicity.score_toxicity(odd_docs, from_odd).count() == len(odd_rows())


def test_toxicity_learns_from_twelve_thousand_labels(spark):
    labels = spark.range(13_000).select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("int").alias("toxic"))
    assert chosen_labels(labels, "toxic", toxicity.TRAINING_DOCUMENTS, F.lit(True)).count() == 12_000


def test_quality_of_held_out_documents(spark, odd_docs):
    """Marks behind each word are bad, but only in texts of many lines: no single feature tells that."""
    rows = []
    for k in range(800):
        marks, lines = k % 2, k // 2 % 2
        text = prose("en", 60, k)
        text = " ".join(w + "#" * marks for w in text.split())
        rows.append((k, text.replace(" ", "\n") if lines else text, 1 - (marks ^ lines)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    model = additive_quality.learn_quality(docs, labels, F.col("doc_id") < 600)
    found = {r.doc_id: r.quality for r in additive_quality.score_quality(docs.where("doc_id >= 600"), model).collect()}
    assert np.mean([(found[k] >= 0.5) == good for k, _, good in rows[600:]]) > 0.95
    odd = additive_quality.score_quality(odd_docs, model).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r.quality <= 1 for r in odd)
    alone = additive_quality.learn_quality(docs, labels.where("false"), F.lit(True))
    assert {r.quality for r in additive_quality.score_quality(odd_docs, alone).collect()} == {0.5}


@pytest.fixture(scope="module")
def likelihoods(spark, odd_docs):
    rows = [(100 + k, prose(["en", "de", "fr"][k % 3], 120, k), k % 5 == 1) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean")
    docs = docs.unionByName(odd_docs.withColumn("held_out", F.lit(True)), allowMissingColumns=True)
    return rows, recurrent_model.score_documents(docs, docs.where("not held_out")).collect()


def test_base_scores_equal_counted_words(likelihoods):
    rows, found = likelihoods
    counts = Counter(w for _, text, held in rows if not held for w in recurrent_model.tokens_of(text.encode()))
    total, slots = sum(counts.values()), len(counts) + 1
    assert len(found) == len(rows) + len(odd_rows())
    for r in found:
        tokens = recurrent_model.tokens_of((r.text or "").encode())
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * slots)) for w in tokens))
        assert np.isfinite(r.score) and r.score < 0


def test_context_beats_counts_on_held_out_texts(likelihoods):
    held = [r for r in likelihoods[1] if r.held_out and r.doc_id and r.doc_id >= 100]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)


def test_rare_words_take_their_counts_by_a_join(spark, monkeypatch):
    docs = spark.createDataFrame([(k, prose("de", 80, k)) for k in range(40)], "doc_id bigint, text string")
    monkeypatch.setattr(recurrent_model, "WORDS", 20)
    whole = {r.doc_id: r for r in recurrent_model.score_documents(docs, docs).collect()}
    monkeypatch.setattr(recurrent_model, "SENT_WORDS", 30)
    for r in recurrent_model.score_documents(docs, docs).collect():
        assert (r.n_known, r.base_score) == (whole[r.doc_id].n_known, pytest.approx(whole[r.doc_id].base_score))


def test_next_word_probabilities_add_up(spark, monkeypatch):
    """Over all known words and one unseen word for each class of endings."""
    monkeypatch.setattr(recurrent_model, "WORDS", 20)
    docs = spark.createDataFrame([(k, prose("fr", 60, k)) for k in range(20)], "doc_id bigint, text string")
    counts = recurrent_model.count_tokens(docs).cache()
    known = recurrent_model.Vocabulary.collect(counts)
    net = recurrent_model.learn(docs, known)
    state, *_ = net.step(np.zeros((1, recurrent_model.WIDTH), np.float32), np.array([3]))
    total, first = 0.0, known.classes * recurrent_model.CLASS_SIZE
    for number, place in enumerate(known.places.tolist()):
        chance = np.exp(net.predict(state, np.array([place]))[0][0])
        total += chance if place < first else chance * 10 ** (known.logs[number] - known.ending_logs[place - first])
    for ending in range(recurrent_model.ENDINGS):
        total += np.exp(net.predict(state, np.array([first + ending]))[0][0]) * 0.5 / 10 ** known.ending_logs[ending]
    assert total == pytest.approx(1, abs=1e-3)


def test_gradients_of_a_window_equal_differences():
    rng = np.random.default_rng(0)
    net = recurrent_model.Network(2)
    net.values[:] = rng.normal(0, 0.3, len(net.values))
    window = rng.integers(0, 2 * recurrent_model.CLASS_SIZE + recurrent_model.ENDINGS, (3, 5)).astype(np.int32)

    def likelihood(values: np.ndarray) -> float:
        moved = recurrent_model.Network(2, values)
        state, total = np.zeros((3, recurrent_model.WIDTH), np.float32), 0.0
        for k in range(4):
            state, *_ = moved.step(state, window[:, k])
            total += float(moved.predict(state, window[:, k + 1])[0].sum())
        return total

    slopes = recurrent_model.window_slopes(net, window, np.zeros((3, recurrent_model.WIDTH), np.float32))[0].values
    for k in np.argsort(-np.abs(slopes))[:40:4]:
        up, down = net.values.copy(), net.values.copy()
        up[k] += 0.01
        down[k] -= 0.01
        assert (likelihood(up) - likelihood(down)) / 0.02 == pytest.approx(slopes[k], rel=0.05, abs=0.01)


def test_all_of_a_long_text_is_learned_from(spark):
    """Each of 300 words has one successor; a short stretch shows few of them."""
    words = [f"w{k}" for k in np.random.default_rng(3).permutation(300)]
    docs = spark.createDataFrame([(k, " ".join((words * 42)[k * 40 :][:12_000])) for k in range(8)], "doc_id bigint, text string")
    held_out = spark.createDataFrame([(9, " ".join(words))], "doc_id bigint, text string")
    found = recurrent_model.score_documents(held_out, docs).first()
    assert found.score > 0.2 * found.base_score


def test_few_texts_are_gone_over_often():
    parts = [np.arange(20, dtype=np.int32)] * 70
    assert recurrent_model.train(recurrent_model.Network(2), parts, np.zeros((70, recurrent_model.WIDTH), np.float32)) >= 200


def test_words_told_apart_follow_their_counts(spark):
    """2,000 words occur 30 times, 500 others once."""
    docs = spark.createDataFrame([(" ".join(f"w{k}" for k in range(2000)),)] * 30 + [(" ".join(f"x{k}" for k in range(500)),)], "text string")
    known = recurrent_model.Vocabulary.collect(recurrent_model.count_tokens(docs).cache())
    apart = {word for word, number in known.number.items() if known.places[number] < known.classes * recurrent_model.CLASS_SIZE}
    assert apart == {recurrent_model.END, *(b"w%d" % k for k in range(2000))}


def test_parts_of_long_texts_go_on_where_the_text_was(monkeypatch):
    monkeypatch.setattr(recurrent_model, "PART", 8)
    rng, net = np.random.default_rng(1), recurrent_model.Network(2)
    net.values[:] = rng.normal(0, 0.3, len(net.values))
    texts = [rng.integers(0, 64, n).astype(np.int32) for n in (3, 29, 8, 1, 17)]
    parts, states = recurrent_model.text_parts(net, texts)
    assert [len(x) - 1 for x in parts] == [3, 8, 8, 8, 5, 8, 1, 8, 8, 1]
    assert np.concatenate([x[1:] for x in parts]).tolist() == np.concatenate(texts).tolist()
    expected = []
    for text in texts:
        state = np.zeros((1, recurrent_model.WIDTH), np.float32)
        for k, place in enumerate([0, *text[:-1]]):
            expected += [state[0]] if k % 8 == 0 else []
            state, *_ = net.step(state, np.array([place]))
    assert np.allclose(states, expected, atol=1e-5)


def test_no_training_texts(odd_docs, no_docs):
    found = recurrent_model.score_documents(odd_docs, no_docs).collect()
    assert len(found) == len(odd_rows()) and all(r.n_known == 0 and np.isfinite(r.score) for r in found)
    assert recurrent_model.score_documents(no_docs, odd_docs).count() == 0
