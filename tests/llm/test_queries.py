"""The queries over a folder of made-up tables, by value, and the pipeline over odd and empty ones."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from depthqc.llm import byte_pairs, queries
from tests.llm.conftest import odd_rows, prose
from tests.llm.test_texts_exact import _components, _cut, _figures, _fingerprint

ITEM = "Which river runs through the green valley of stones? The silver Aldra."


def _documents() -> list[tuple]:
    """Odd rows and sixty documents: near copies, a shared passage, a toxic sentence, marks in bad ones, a benchmark item."""
    passage, rows = prose("en", 120, 900), odd_rows()
    for k in range(60):
        lang = ["en", "de", "fr"][k % 3]
        text = prose(lang, 90, 1000 + k - k % 2 * (k < 20))
        text += " you moron scum." * (k % 4 == 1) + (" " + passage) * (k % 10 == 2) + (" " + ITEM) * (k == 33)
        rows.append((100 + k, text if k % 5 else text.replace(" ", "# "), lang, "web"))
    return rows


def _save(spark, folder, rows):
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("#" not in (text or "#")), int("moron" in (text or ""))) for i, text, _, _ in rows if i is not None]
    spark.createDataFrame(sorted(set(labels)), "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _save(spark, str(tmp_path_factory.mktemp("texts")), _documents())


def _rows(found, *columns) -> Counter:
    return Counter(tuple(r) for r in found.select(*columns).collect())


def _sha(data: bytes | str) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def _held_out(doc_id: int | None, parts: int, which: int) -> bool | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % parts == which


def test_exact_results(spark, folder):
    rows = _documents()
    ids, texts = [r[0] for r in rows], [r[1] or "" for r in rows]
    prints = [_fingerprint(x) for x in texts]
    assert _rows(queries.near_duplicate_groups(spark, folder), "doc_id", "fingerprint", "component_id") == Counter(
        zip(ids, (f"{x:016x}" for x in prints), _components(list(zip(ids, prints)), 3)))

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encode = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    tokens = [encode(x) for x in texts]
    assert _rows(queries.token_round_trip(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == Counter(
        (i, len(x), _sha(",".join(map(str, x))), _sha(text)) for i, x, text in zip(ids, tokens, texts))

    data = [x.encode() for x in texts]
    cut = _cut(data, 400)
    assert _rows(queries.repeated_passages_removed(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == Counter(
        (i, len(x), gone, spans, _sha(kept)) for i, x, (gone, spans, kept) in zip(ids, data, cut))
    assert sum(gone > 0 for gone, _, _ in cut) > 5

    assert _rows(queries.quality_rules(spark, folder), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == Counter(
        (i, *(f := _figures(x)), f[0] < 50 or 100 * f[4] > 50 * f[0]) for i, x in zip(ids, texts))
    assert _rows(queries.benchmark_leaks(spark, folder), "doc_id", "item_id") == Counter([(133, 1)])


def test_learned_results(spark, folder):
    rows = _documents()
    for query, least, parts, which in ((queries.document_toxicity, 0.5, 5, 0), (queries.document_quality, 0.3, 5, 0)):
        found = query(spark, folder).collect()
        assert Counter((r.doc_id, r.held_out) for r in found) == Counter((i, _held_out(i, parts, which)) for i, *_ in rows)
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= least) for r in found)
    toxic = {r.doc_id for r in queries.document_toxicity(spark, folder).collect() if r.predicted}
    assert toxic == {i for i, text, _, _ in rows if "moron" in (text or "")}
    languages = queries.document_languages(spark, folder).collect()
    assert Counter((r.doc_id, r.held_out) for r in languages) == Counter((i, _held_out(i, 3, 1)) for i, *_ in rows)
    known = {i: lang for i, _, lang, _ in rows if i and i >= 100}
    assert np.mean([r.lang_pred == known[r.doc_id] for r in languages if r.doc_id in known]) > 0.95


def test_pipeline_keeps_clean_documents_once(spark, folder):
    """Stages drop toxic texts, near copies and the benchmark item; a shared passage goes, its documents stay."""
    rows = {i: text for i, text, _, _ in _documents()}
    found = {r.doc_id: list(r.ids) for r in corpus_pipeline.run(spark, folder).collect()}
    assert not {i for i in found if "moron" in (rows[i] or "")} and 133 not in found
    clean = {i for i in range(120, 160) if "moron" not in rows[i] and i != 133}
    assert clean <= set(found) and all(found[i] for i in clean)
    assert {7, 8} & set(found) == {7}


def test_pipeline_of_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _save(spark, str(tmp_path), [])).count() == 0
