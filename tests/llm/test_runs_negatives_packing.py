"""Periodic runs, hard negatives and packed sequences, against brute-force versions over made-up rows."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depthqc.llm import hard_negatives, packing, periodic_runs, queries
from tests.llm.conftest import odd_rows, prose


def _runs(words: list[bytes], least_words: int, repeats: int) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period and can't be extended, unless it has a smaller period."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                part = words[start:end]
                smallest = next(q for q in range(1, period + 1) if part[q:] == part[:-q])
                if len(part) >= max(least_words, repeats * period) and smallest == period:
                    found.append((start, len(part), period))
                start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least_words, repeats", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_all_periods_tried(least_words, repeats):
    rng = random.Random(least_words)
    for _ in range(300):
        texts = [[w for _ in range(rng.randint(0, 8)) for w in rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 5)) * rng.randint(1, 7)] for _ in range(3)]
        found = list(zip(*(x.tolist() for x in periodic_runs.periodic_runs(texts, least_words, repeats))))
        assert found == [(k, *run) for k, words in enumerate(texts) for run in _runs(words, least_words, repeats)]


def test_collapsed_texts_keep_one_period(spark, odd_docs, no_docs):
    rows = [(20, "so it goes on and on and on and on and on it goes"), (21, "a b a b a b a"), (22, "x " * 50_000)]
    docs = odd_docs.select("doc_id", "text", "Rare").unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"), allowMissingColumns=True)
    found = periodic_runs.collapse_runs(docs.withColumn("runs", F.lit(1))).collect()
    assert len(found) == len(odd_rows()) + 3
    by_id = {r.doc_id: r for r in found}
    assert by_id[20].collapsed == "so it goes on and it goes"
    assert [tuple(r) for r in by_id[20].runs] == [(3, 9, 2)]
    assert by_id[21].collapsed == "a b a b a b a" and not by_id[21].runs  # three and a half periods
    assert by_id[22].collapsed == "x" and [tuple(r) for r in by_id[22].runs] == [(0, 50_000, 1)]
    assert (by_id[1].n_words, by_id[1].runs, by_id[1].collapsed) == (0, [], "")
    assert by_id[8].Rare == "kept"
    assert periodic_runs.collapse_runs(no_docs).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    for axes, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        keys = hard_negatives.hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def _hard_negatives(rows: list[tuple], anchors: set[int], share: tuple[int, int], most: int) -> set[tuple]:
    usable = [(i, np.floor(8 * np.array(v, float)), label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for i, vector, label in usable:
        if i not in anchors:
            continue
        scored = sorted((-int(vector @ v), j, other) for j, v, other in usable if j != i)
        for score, j, _ in [x for x in scored if x[2] == label][:most]:
            near = [x for x in scored if x[2] != label and share[0] * score >= 100 * x[0] >= share[1] * score][:most]
            found |= {(i, j, rank, k, -score, -other) for rank, (other, k, _) in enumerate(near, 1)}
    return found


def test_hard_negatives_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PACKED_ZONES", 3)
    rng = random.Random(5)
    rows = [(i, [round(rng.gauss(0.3 * (i % 3), 1), 1) for _ in range(5)], i % 3) for i in range(300)]
    rows += [(i, rows[0][1], i % 2) for i in range(300, 420)]  # one vector many times: ties
    rows += [(500, None, 1), (510, [1.0, None, 0.0, 0.0, 0.0], 1), (520, [float("nan")] * 5, 1), (530, [float("inf")] * 5, 0), (540, [1.0] * 5, None), (550, [0.0] * 5, 2)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, tile string")
    for share in ((80, 100), (50, 120)):
        found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, 3, 3, share, scale=8).collect()
        wanted = _hard_negatives(rows, set(range(0, 600, 10)), share, 3)
        assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_negatives_are_found_among_repeated_ids_and_vectors_of_other_sizes(spark):
    rows = [(1, [1.0, 1.0], 0), (1, [1.0, 1.0], 0), (2, [1.0], 0), (3, [1.0, 0.0, 5.0], 1), (3, [1.0, 0.0, 5.0], 1), (4, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 1, scale=1).collect()
    assert [tuple(r) for r in sorted(found)] == [(1, 2, 1, 3, 1, 1), (1, 2, 2, 3, 1, 1)]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_get_the_ids_of_whole_texts(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    texts = [text or "" for _, text, _, _ in odd_rows()] + [
        "Don't STOP!! it's 3.14, café. café. İstanbul... ». क़. x y z\u0085w \x1c!", "<|endoftext|> <|startoftext|>. 'S 's. ''s, a'. 12% ١. 一.",
        prose("de", 500, 1).title(), prose("fr", 500, 2).upper()]
    found = packing.WordTokens(open(tokenizer_file, encoding="utf-8").read()).encode([x.encode() for x in texts])
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_pieces_fill_sequences_and_join_to_documents(spark, odd_docs, no_docs):
    def tokens():
        return lambda texts: [np.frombuffer(x, np.uint8).astype("<u4").tobytes() for x in texts]

    docs = odd_docs.repartition(4, "row").withColumn("start", F.lit("own")).withColumn("part", F.lit(7))
    found = sorted(packing.pack_documents(docs, tokens, end_id=300, size=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    place, pieces = 0, defaultdict(list)
    for r in found:
        assert r.sequence_id * 64 + r.offset == place and r.offset + r.length <= 64 and r.length > 0
        assert (r.part, r.Rare) == (7, "kept")
        place += r.length
        pieces[r.row].append(r)
    for row, (_, text, _, _) in enumerate(odd_rows()):
        parts = sorted(pieces[row], key=lambda r: r.start)
        assert [r.start for r in parts] == [sum(x.length for x in parts[:k]) for k in range(len(parts))]
        ids = np.frombuffer(b"".join(bytes(r.tokens) for r in parts), "<u4").tolist()
        assert ids == [*(text or "").encode(), 300] and {r.doc_tokens for r in parts} == {len(ids)}
    assert packing.pack_documents(no_docs, tokens, end_id=300).count() == 0


def test_packed_documents_of_a_folder(spark, scratch, tokenizer_file):
    spark.createDataFrame([(1, "Hello world"), (2, None), (3, "ha " * 3000)], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.packed_sequences(spark, scratch).collect()
    assert {r.doc_id: r.doc_tokens for r in found} == {1: 3, 2: 1, 3: 3001}
    assert max(r.sequence_id for r in found) == 3005 // 2048
