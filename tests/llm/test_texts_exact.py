"""Operators with one right answer, against brute-force versions over made-up documents."""

from __future__ import annotations

import base64
import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from depthqc.llm import byte_pairs, decontamination, quality_limits, simhash, suffixes, texts, token_lengths
from tests.llm.conftest import odd_rows, prose


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ranks_are_read_as_written(ranks):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        token, rank = next(lines).split()
    assert ranks[base64.b64decode(token)] == int(rank)


def test_token_ids_equal_the_public_tokenizer_and_decode_back(odd_docs, ranks, reference):
    encoded = byte_pairs.encode_texts(odd_docs, ranks)
    rows = byte_pairs.decode_ids(encoded.withColumn("again", F.col("ids")), ranks).collect()
    assert len(rows) == len(odd_rows())
    for row in rows:
        assert row.again == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
        assert row.Rare == "kept"


def test_length_histogram_answers_every_limit(spark, odd_docs, ranks, reference):
    lengths = [len(reference.encode_ordinary(text or "")) for _, text, _, _ in odd_rows()]
    histogram = token_lengths.length_histogram(token_lengths.token_lengths(odd_docs, ranks)).cache()
    for row in histogram.collect():
        assert row.documents == lengths.count(row.n_tokens)
        assert row.longer == sum(x > row.n_tokens for x in lengths)
        assert (row.tokens, row.tokens_kept) == (sum(lengths), sum(min(x, row.n_tokens) for x in lengths))
    asked = [0, 2, 1000, 10**9]
    found = {r.context_limit: r for r in token_lengths.at_limits(histogram, asked).collect()}
    assert {k: (r.longer, r.tokens_kept) for k, r in found.items()} == {k: (sum(x > k for x in lengths), sum(min(x, k) for x in lengths)) for k in asked}
    middle = {r.share: r.n_tokens for r in token_lengths.quantile_lengths(histogram, [0.5, 1.0]).collect()}
    assert middle == {0.5: sorted(lengths)[(len(lengths) - 1) // 2], 1.0: max(lengths)}


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints: list[tuple[int | None, int]], distance: int) -> list[int | None]:
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= distance and group[a] != group[b]:
                group = [group[b] if x == group[a] else x for x in group]
    least = {g: min((i for (i, _), x in zip(prints, group) if x == g and i is not None), default=None) for g in set(group)}
    return [least[g] for g in group]


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    rows = [(k + 100, prose("en", 300, k // 4) + " end" * (k % 4), "en", "a") for k in range(60)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").select("doc_id", "text"))
    texts = [(r[0], _fingerprint(r[1])) for r in odd_rows() + rows]
    wanted = Counter((i, f, c) for (i, f), c in zip(texts, _components(texts, 3)))
    found = Counter((r.doc_id, r.simhash & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == wanted


def test_large_shards_are_split_over_trees(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 8)
    rng = np.random.default_rng(3)
    values = [int(x) for x in {int(sum(1 << b for b in rng.choice(40, int(rng.integers(0, 5)), replace=False))) for _ in range(150)}]
    links = simhash.near_links(spark.createDataFrame([(x,) for x in values], "simhash bigint"), 3).collect()
    group = {x: x for x in values}
    for a, b in links:
        assert a != b
        group = {k: group[b] if g == group[a] else g for k, g in group.items()}
    wanted = _components([(x, x) for x in values], 3)
    assert len(set(group.values())) == len(set(wanted))


def test_one_document_of_each_group_stays(odd_docs):
    kept = simhash.keep_one_of_each(odd_docs).collect()
    ids = [r.doc_id for r in kept]
    assert ids.count(7) == 2 and 8 not in ids and 4 in ids
    assert ids.count(None) == 2 and {r.doc_id for r in kept if not (r.text or "").strip()} == {1, None}


def _cut(texts: list[bytes], length: int) -> list[tuple[int, int, bytes]]:
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    found = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = True
        found.append((int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(x for x, g in zip(t, gone) if not g)))
    return found


@pytest.mark.parametrize("length", [40, 64])
def test_repeated_strings_are_removed_to_the_byte(spark, length, monkeypatch):
    monkeypatch.setattr(suffixes, "STRETCHES", 4)
    shared = [prose("fr", 30, 500 + k) for k in range(3)]
    rows = [(k, prose("de", 20, k) + shared[k % 3][k % 7 :] + prose("en", 10, k) + shared[(k + 1) % 3][: 90 + k]) for k in range(40)]
    rows += [(50, "ab" * 60), (51, "x" * (length + 1)), (52, "y" * length), (53, None), (54, ""), (None, shared[0]), (55, rows[3][1]), (55, rows[3][1])]
    found = suffixes.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("starts", F.lit(1)), length).collect()
    wanted = Counter((i, *x) for (i, _), x in zip(rows, _cut([(t or "").encode() for _, t in rows], length)))
    assert Counter((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == wanted


def test_characters_are_removed_whole(spark):
    repeated = "é" * 30
    rows = [(1, "ã" + repeated), (2, "a" + repeated)]
    left = suffixes.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), 41, as_text=True).collect()
    assert {r.doc_id: r.kept for r in left} == {1: "ã", 2: "a"}


def test_suffix_array_orders_suffixes():
    texts = [b"banana", b"ananas", b"aaaa", b"b"]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(x) for x in texts])
    suffix = {start: b"".join(texts)[start : int(ends[np.searchsorted(ends, start, "right")])] for start in range(len(data))}
    order = suffixes.suffix_array(data, ends, 10)
    assert sorted(order.tolist()) == list(range(len(data)))
    assert [suffix[int(k)] for k in order] == sorted(suffix.values())


def test_every_item_above_the_threshold_is_found():
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.4, 20) % 60).encode() for _ in range(80)]
    found_in = Counter(w for t in texts for w in set(decontamination.words_of(t)))
    index = decontamination.ItemIndex.build(texts, 0.4, len(texts), 20.0, found_in)
    for query in texts[::3]:
        terms = sorted({index.terms[w] for w in decontamination.words_of(query)})
        scores = np.zeros(len(texts))
        for t in terms:
            scores[index.items[t]] += index.scores[t]
        assert [k for k, _ in sorted(index.search(terms))] == np.flatnonzero(scores >= 0.4).tolist()


def test_leaks_are_verified_by_question_and_answer(spark, odd_docs, no_docs):
    items = [(1, "Which river runs through the green valley of stones? The silver Aldra."), (2, None), (3, "!!"), (4, "Name the tallest tower in the old harbour town. It is Kestrel.")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    filler = prose("en", 400, 5)
    rows = [(20, f"{filler} {items[0][1]} {filler}"), (21, filler), (22, items[3][1].upper()), (23, "Which river runs through the green valley of stones? Nobody knows.")]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = {(r.doc_id, leak.item_id) for r in decontamination.find_leaks(docs, benchmark).collect() for leak in r.leaks}
    assert found == {(20, 1), (22, 4)}
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0
    assert all(r.leaks == [] for r in decontamination.find_leaks(docs, benchmark.where("false")).collect())


def test_several_indexes_answer_like_one(spark, monkeypatch):
    items = [(k, prose("de", 25, k)) for k in range(12)]
    docs = spark.createDataFrame([(k, prose("en", 50, k) + " " + items[k][1]) for k in range(12)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    once = {(r.doc_id, x.item_id) for r in decontamination.find_leaks(docs, benchmark).collect() for x in r.leaks}
    monkeypatch.setattr(decontamination, "INDEXED_ITEMS", 5)
    assert {(r.doc_id, x.item_id) for r in decontamination.find_leaks(docs, benchmark).collect() for x in r.leaks} == once >= {(k, k) for k in range(12)}


def test_a_long_item_changes_no_other_result(spark, monkeypatch):
    """The answer's words are scattered over a long text; that is no leak, whatever else the benchmark holds."""
    monkeypatch.setattr(decontamination, "LOOKED_UP", 10)
    items = [(1, "Which river runs through the green valley of stones? The silver Aldra."), (2, prose("de", 3000, 8))]
    scattered = prose("en", 900, 1) + " silver " + prose("en", 900, 2) + " Aldra the " + prose("en", 200, 3)
    docs = spark.createDataFrame([
        (1, "Which river runs through the green valley of stones? Nobody knows. " + scattered, 5), (2, f"{scattered} {items[0][1]} {scattered}", 5),
        (3, f"{scattered} {items[1][1]} {scattered}", 5)], "doc_id bigint, text string, leaks_before int")
    for chosen in (items[:1], items):
        benchmark = spark.createDataFrame(chosen, "item_id bigint, text string")
        found = {(r.doc_id, leak.item_id) for r in decontamination.find_leaks(docs, benchmark).collect() for leak in r.leaks if r.leaks_before == 5}
        assert found == {(2, 1), (3, 2)} & {(k, i) for k in (2, 3) for i, _ in chosen}


def test_columns_of_helpers_may_be_taken(spark):
    rows = [(1, "a b c " * 30, 1), (2, "a b c " * 30, 2), (3, "other words", 3)]
    names = ("text_hash", "starts", "repeats", "same_id", "_id", "kept_id")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n int").select("doc_id", "text", *(F.col("n").alias(x) for x in names))
    for found in (suffixes.remove_repeats(docs, 40), simhash.keep_one_of_each(docs)):
        assert {r.doc_id for r in found.collect()} >= {1, 3}
        assert all(r[x] == r.doc_id for r in found.collect() for x in names)


def _figures(text: str | None) -> tuple[int, ...]:
    words = (text or "").encode().split()
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").encode().split(b"\n") if x.split()]
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_figures_and_limits_by_source(spark, odd_docs):
    clean = [(1000 + k, prose("en", 80, k), "en", "a") for k in range(150)]
    marked = [(2000 + k, " ".join(w + "***" for w in prose("en", 80, k).split()), "en", "marked") for k in range(150)]
    stray = [(3000, marked[0][1], "en", "a"), (3001, "again and again " * 40, "en", "a"), (3002, "line one\nline one\n \n", "en", "a")]
    docs = odd_docs.unionByName(spark.createDataFrame(clean + marked + stray, "doc_id bigint, text string, lang string, source string"), allowMissingColumns=True)
    rows = quality_limits.apply_quality_rules(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _figures(r.text)
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
    kept = {r.doc_id for r in rows if r.kept}
    assert kept >= {r[0] for r in clean + marked}  # marks are usual in one source only
    assert not kept & {3000, 3001, 3002}


def test_empty_tables_give_empty_results(no_docs, ranks):
    assert byte_pairs.encode_texts(no_docs, ranks).count() == 0
    assert token_lengths.length_histogram(token_lengths.token_lengths(no_docs, ranks)).count() == 0
    assert simhash.keep_one_of_each(no_docs).count() == 0
    assert suffixes.remove_repeats(no_docs).count() == 0
    assert quality_limits.apply_quality_rules(no_docs).count() == 0


def test_usual_limits_move_smoothly_as_a_source_grows(spark):
    """Source a writes words of 4 to 12 characters and the much larger b of 6 to 14."""
    def most(size: int) -> float:
        n = F.when(F.col("id") < size, 4.0).otherwise(6.0) + F.col("id") * 37 % 101 * 0.08
        rows = spark.range(size + 3000).select(
            F.lit("en").alias("lang"), F.when(F.col("id") < size, "a").otherwise("b").alias("source"), F.lit(False).alias("base_failed"),
            F.lit(800).alias("n_words"), (800 * n).alias("word_chars"), F.lit(100).alias("n_lines"),
            *(F.lit(0).alias(x) for x in ("n_symbols", "n_dup_lines", "n_repeat_words")))
        return quality_limits.usual_limits(rows).where("usual.source = 'a'").first().usual.most_word_length

    few, below, above, many = map(most, (2, 99, 100, 20_000))
    assert few > many + 1
    assert abs(below - above) < 0.5


def test_batches_are_taken_in_parts_of_few_bytes():
    long, short = "x" * 5_000_000, "y" * 1_000
    batch = pa.RecordBatch.from_pydict({"doc_id": range(10_002), "text": [None, *[short] * 10_000, long]})
    parts = list(texts.in_parts([batch, batch.slice(0, 0)], 1))
    assert [x for part in parts for x in part.column(0).to_pylist()] == list(range(10_002))
    assert max(part.column(1).nbytes for part in parts) < len(long) + texts.TEXT_BYTES


def test_hashing_long_texts_takes_little_memory():
    made = [np.random.default_rng(k).bytes(300_000) for k in range(5)]
    tracemalloc.start()
    finder = suffixes.StretchFinder(400)
    for pieces in suffixes._pieces(made, 400):
        finder.find([x for *_, x in pieces])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 60_000_000
