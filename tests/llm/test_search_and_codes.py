"""Lexical search, vector codes and chunked encoding against brute force and the libraries. Every text and vector is made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from emporium.llm import chunked_bpe, lexical_search, queries, vector_codes
from emporium.session import fresh_folder

ODD = [None, "", "  .,", "a", "A a-a", "x " * 3000, "é ß 中文　 'sit 're   12½ !?", "word" * 5000, " " * 2000]


def texts(n: int, seed: int) -> list[str | None]:
    """Texts of common and rare words, some with a passage that others have too, and odd ones."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(600)]
    often = [1 / (i + 1) for i in range(600)]
    shared = " ".join(draw.choices(words, k=400))
    made = [" ".join(draw.choices(words, often, k=draw.randint(1, 200))) for _ in range(n)]
    made += [f"{m[: draw.randrange(60)]}{shared}, {m}".title() for m in made[: n // 10]]
    return made + made[:5] + ODD


def terms(text: str | None) -> list[str]:
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def best_documents(docs: list, items: list, top: int) -> dict:
    """Scores every document for every item."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    held = Counter(w for _, c in counted for w in c)
    n = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    found = {}
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * n // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(terms(text)) if w in c)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        for rank, (score, missing, doc) in enumerate(sorted(scores)[:top], 1):
            found[item, rank] = (None if missing else doc, -score)
    return found


@pytest.mark.parametrize("top, block, at_once", [(50, 512, 1000), (3, 16, 4)])
def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch, top, block, at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    docs = list(enumerate(texts(600, 1))) + [(None, "w3 w5 w500 w3"), (7, "w3 w5 again")]
    items = list(enumerate([*texts(12, 2), "w1", "w599 w599 unknown", "Unknown"]))
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    path = fresh_folder(spark, "index")
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    lexical_search.write_index(table, path)
    found = lexical_search.search(spark.read.parquet(path), spark.createDataFrame(items, "item_id long, text string"), top).collect()
    want = best_documents(docs, items, top)
    assert len(found) == len(want)
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in found} == want


def test_search_excludes_documents_without_scoring_them(monkeypatch):
    rows = pa.array([f"common w{i % 50} " + "rare " * (i < 60) for i in range(512)])
    found, counts, starts, lengths = lexical_search.counted_terms(rows)
    vocabulary, _, _, _ = lexical_search.counted_terms(pa.array(["common rare"]))
    bitmaps = lexical_search._signatures(found, counts, np.repeat(np.arange(512), np.diff(starts)), 512)
    search = lexical_search._Search([np.array([0, 1])], np.full(2, 1000), vocabulary, 512, int(lengths.sum()), 50)
    block = (np.arange(512), lengths, starts[1:], found, counts, bitmaps.ravel())
    search.block(*block)
    scored = []
    monkeypatch.setattr(search, "_sums", lambda shares, sums=search._sums: scored.append(shares.shape[1]) or sums(shares))
    search.block(*block)
    assert scored[0] == 512 and scored[1] < 100


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1"), (2, None)], "item_id long, text string")
    path = fresh_folder(spark, "index")
    lexical_search.write_index(docs, path)
    assert lexical_search.search(spark.read.parquet(path), items).count() == 0
    assert lexical_search.search(spark.read.parquet(path), items.limit(0)).count() == 0


def coded(rows: list, parts: int, entries: int, rounds: int) -> tuple[dict, np.ndarray]:
    """Compares every part with every entry."""
    kept = sorted((i, tuple(v)) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    points = np.floor(np.array([v for _, v in kept]) * 1024).astype(np.int64).reshape(len(kept), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        gaps = ((points[:, :, None] - books[None]) ** 2).sum(3)
        nearest = gaps.argmin(2)
        if step < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    mine = points[nearest[:, p] == e, p]
                    if len(mine):
                        books[p, e] = mine.sum(0) // len(mine)
    return {i: (bytes(c.tolist()).hex(), int(g)) for (i, _), c, g in zip(kept, nearest, gaps.min(2).sum(1))}, books


@pytest.mark.parametrize("length, entries, spread", [(8, 256, 1.0), (16, 20, 0.01), (4, 256, 0.002)])
def test_vector_codes_match_comparing_with_every_entry(spark, length, entries, spread):
    draw = np.random.default_rng(length)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(0, spread, (900, length)).astype(np.float32))]
    rows += [(1000, None), (1001, [None] * length), (1002, [math.nan] * length), (1003, [math.inf] * length), (1004, []), (1005, rows[3][1])]
    table = spark.createDataFrame([(i, v, i % 3 or None, "clash") for i, v in rows], "vec_id long, embedding array<float>, label int, code string").repartition(5)
    found, books = vector_codes.coded_vectors(table, entries=entries)
    want, want_books = coded(rows, 4, entries, 4)
    assert np.array_equal(books, want_books)
    found = found.collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == want and len(found) == len(want)
    assert all(r.label == (r.vec_id % 3 or None) for r in found)


def test_vector_codes_of_nothing_and_of_other_lengths(spark):
    schema = "vec_id long, embedding array<double>"
    found, books = vector_codes.coded_vectors(spark.createDataFrame([(1, None)], schema))
    assert found.count() == 0 and books.size == 0
    found, books = vector_codes.coded_vectors(spark.createDataFrame([(1, [0.5] * 6), (2, [0.5] * 7), (3, [1e300] * 6), (3, [1e300] * 6)], schema))
    assert sorted((r.vec_id, r.error) for r in found.collect()) == [(1, 0), (3, 0), (3, 0)] and books.shape == (4, 3, 2)


def test_group_totals_of_large_and_small_groups(spark):
    rows = [(i, None if i % 3 == 0 else 1 if i < 2000 else i) for i in range(6000)]
    table = spark.createDataFrame(rows, "n long, label int")
    want = Counter()
    for n, label in rows:
        want[label] += n
    found = vector_codes.with_group_total(table, "label", "n", "total").collect()
    assert sorted(r.n for r in found) == list(range(6000)) and all(r.total == want[r.label] for r in found)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_chunked_ids_are_those_of_the_whole_texts(spark, tokenizer):
    draw = random.Random(4)
    signs = "aab sStTmdrevl'''' \n\t 　   12½é中ß!?.- a b c d e "
    made = texts(200, 3) + ["".join(draw.choices(signs, k=draw.randint(0, 6000))) for _ in range(80)]
    made += ["<|endoftext|>", "one<|endoftext|> two <|endoftext|><|endoftext|>", "ab cd " * 250_000]
    rows = [(i, t, "clash") for i, t in enumerate(made)] + [(None, "no id", None), (0, made[0], None)]
    found = chunked_bpe.encoded_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)).collect()
    assert len(found) == len(rows)
    for r in found:
        want = tokenizer.encode("no id" if r.doc_id is None else made[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want
        assert r.decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_recurring_chunks_are_encoded_once():
    draw = random.Random(6)
    passage = " ".join(f"w{draw.randrange(10**6)}" for _ in range(3000))
    coder = chunked_bpe.Vocabulary(os.environ["TOKENIZER_DIR"]).encode_plain
    list(coder(pa.array([passage])))
    alone = coder.encoded
    list(coder(pa.array([f"{i} other beginnings {passage} and ends {i}" for i in range(20)])))
    assert alone > 20 and coder.encoded - alone <= 20 * 5


def test_queries_return_digests_of_the_results(spark, data_dir, tokenizer):
    folder = f"{data_dir}/sf0.001"
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = queries.chunked_bpe_round_trip(spark, folder).collect()
    assert len(found) == len(docs)
    for r in found:
        ids = tokenizer.encode(docs[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(docs[r.doc_id]))

    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    want, books = coded([(r.vec_id, r.embedding) for r in vectors], 4, 256, 4)
    totals = Counter()
    for r in vectors:
        totals[r.label] += want[r.vec_id][1]
    digest = sha(",".join(map(str, books.ravel().tolist())))
    labels = {r.vec_id: r.label for r in vectors}
    for r in queries.vector_codes(spark, folder).collect():
        assert (r.code, r.error) == want.pop(r.vec_id) and r.label_error == totals[labels[r.vec_id]] and r.codebooks_sha256 == digest
    assert not want

    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = queries.ranked_documents(spark, folder)
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in found.collect()} == best_documents(list(docs.items()), items, 50)
