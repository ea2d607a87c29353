"""Corpus operators against brute force, exact round trips and held-out labels. Every text is made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib
from pathlib import Path
from urllib.parse import urljoin

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm import batches, bpe, embedding_dedup, exact_dedup, language_id, packing, similarity_join, token_files, token_lengths, tokens, toxicity, url_filters
from emporium.llm.shingles import text_slices

ODD = [None, "", "   ", "A", "a", "one two", "One two", "x " * 3000, "é ß 中文 　 'sit 're  \n\n 12½ !?", "<|endoftext|>"]


def texts(n: int = 60, seed: int = 1) -> list[str | None]:
    """Random texts with equal and slightly changed copies, and odd ones."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    made = [" ".join(draw.choices(words, k=draw.randint(5, 120))) for _ in range(n)]
    for text in made[: n // 2]:
        copy = text.split()
        copy[draw.randrange(len(copy))] = "changed"
        made += [" ".join(copy), text.upper()]
    return made + ODD


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", 1, "clash") for i, t in enumerate(texts())] + [(None, None, None, None, None, None), (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens int, digest string").repartition(3)


@pytest.fixture(scope="module")
def ids_of():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def little_endian(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def shingles(text: str | None, n: int) -> set:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)})) if w]
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


@pytest.mark.parametrize("words, percent, block", [(4, 85, 2_000_000), (5, 80, 2_000_000), (2, 60, 300)])
def test_jaccard_components_match_all_pairs(docs, monkeypatch, words, percent, block):
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", block)
    sets = {i: shingles(t, words) for i, t in enumerate(texts())}
    label = {i: i for i in sets}
    for (i, a), (j, b) in itertools.combinations(sets.items(), 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            low, high = sorted((label[i], label[j]))
            label = {k: low if v == high else v for k, v in label.items()}
    found = similarity_join.similar_documents(docs, words, percent).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(s), label[i]) for i, s in sets.items()}


def test_pieces_are_those_of_the_libraries(ids_of):
    draw = random.Random(5)
    signs = "aab sStTmdrevl'''' \n\t 　 12½é中ß!?.-́"
    made = ["".join(draw.choices(signs, k=draw.randint(0, 30))) for _ in range(3000)] + ODD
    want = [ids_of(t) for t in made]
    model = bpe.ByteBpe(bpe.vocabulary_path())
    for coder in (tokens.library_coder(), model.encode):
        got = [ids[a:b] for _, ids, at in coder(pa.array(made, pa.string())) for a, b in zip(at[:-1], at[1:])]
        assert [g.tolist() for g in got] == want
    assert all(model.decode(g).tobytes() == (t or "").encode() for g, t in zip(got, made))


def test_token_results_round_trip(spark, docs, ids_of, scratch):
    want = {i: ids_of(t) for i, t in enumerate(texts())}
    for r in bpe.encoding_digests(docs, bpe.vocabulary_path()).where("doc_id is not null").collect():
        assert (r.n_tokens, r.ids_sha256) == (len(want[r.doc_id]), hashlib.sha256(little_endian(want[r.doc_id])).hexdigest())
    known = docs.where("doc_id is not null")
    token_files.write_token_files(known, f"{scratch}/ids")
    at = 0
    for r in token_files.token_positions(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        own = want[r.doc_id] + [0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(own), zlib.crc32(little_endian(own)))
        at += len(own)
    assert [r.ids for r in token_files.read_token_files(spark, f"{scratch}/ids", [3]).collect()] == [want[3] + [0]]
    sequences: dict = {}
    pieces: dict = {}
    for r in packing.packed(known, window=64).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in pieces.items()} == {i: ids + [0] for i, ids in want.items()}
    for laid in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(laid)))
        assert [offset for offset, _ in sorted(laid)] == [0, *ends[:-1]] and ends[-1] <= 64
    lengths = [len(x) for x in want.values()]
    for r in token_lengths.context_totals(token_lengths.length_histogram(known)).collect():
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths) and r.docs_longer == sum(n > r.n_tokens for n in lengths)


def test_cuts_cost_the_least():
    draw = random.Random(2)
    for _ in range(100):
        places = list(itertools.accumulate([0] + [draw.randint(1, 6) for _ in range(draw.randint(1, 9))]))
        penalty = [draw.randint(0, 5) for _ in places]
        cost = lambda cuts: sum(10 - (b - a) + penalty[places.index(b)] for a, b in zip(cuts, cuts[1:]))
        every = ([places[0], *inner, places[-1]] for k in range(len(places) - 1) for inner in itertools.combinations(places[1:-1], k))
        assert cost(packing.best_cuts(places, penalty, 10)) == min(cost(c) for c in every if all(b - a <= 10 for a, b in zip(c, c[1:])))


def test_exact_duplicates(docs):
    groups: dict = {}
    for i, t in enumerate(texts()):
        groups.setdefault((t or "").encode().lower(), []).append(i)
    groups[b""].append(-1)  # the row without id has no text either
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g if i >= 0}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs).where("doc_id is not null").collect()} == want


def test_copies_are_found_when_an_id_has_two_texts(spark):
    rows = [(i, f"text {i % 20}") for i in range(40)] + [(i, f"other {i}") for i in range(40)]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.group_size, r.kept) for r in found) == sorted([(i, 2, i >= 20) for i in range(40)] + [(i, 1, True) for i in range(40)])


@pytest.mark.parametrize("n", [0, 1, 2, 50, 5000])
def test_fuse_filter_holds_its_keys(n):
    keys = np.random.default_rng(n).integers(0, 1 << 62, 20_000).astype(np.uint64)
    made = exact_dedup.FuseFilter.build(keys[:n])
    assert made.may_hold(keys[:n]).all() and made.may_hold(keys[10_000:]).mean() < 0.01


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "http://A.bad.com/de/x?q", None), (2, "https://plain.net/a", link("http://a.bad.com/de/x?q")), (3, "http://plain.net/b#f", '<meta http-equiv="refresh" content="0; url=/a">'),
        (4, "https://shop.org/a", link("https://twin.net/")), (5, "http://www.twin.net/", link("http://a.bad.com/de/x?q")), (6, None, None), (7, "no scheme", None), (8, "http://other.net", None),
    ]
    rules = [("allow", "org", "/"), ("block", "com", "/de/"), ("allow", "good.com", "/de/")]
    own = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judged_pages(spark.createDataFrame(rows[:3] + rows[5:], "page_id long, url string, html string"), rules).collect()}
    assert own[1] == ("a.bad.com", "/de/x", "com/de/", "block")
    assert own[2][2:] == own[3][2:] == (None, "block") and own[6] == own[7] == ("", "", None, "allow") and own[8] == ("other.net", "", None, "allow")
    allowed = {r.page_id: r.verdict for r in url_filters.judged_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert allowed[2] == allowed[5] == "allow" and allowed[1] == "block"  # the allowed shop is an alias of theirs


def test_relative_links_stay_on_their_site(spark):
    targets = ["g", "./g", "g/", "/g", "//g", "?y", "g?y", "#s", "g#s", "", ".", "./", "..", "../", "../g", "../..", "../../../g", "/./g", "/../g", "g.", "..g", "./g/.", "g/./h", "g/../h", "g?y/../x", "http://o.net/x"]
    base = "http://a/b/c/d;p?q"
    rows = [(t, base) for t in targets] + [("mailto:x@y", base), ("javascript:void(0)", base), ("http:", base), ("g", "http://a"), ("?y", "http://a"), ("g", "no address")]
    found = [r[0] for r in spark.createDataFrame(rows, "target string, url string").select(url_filters.resolved(F.col("target"), F.col("url"))).collect()]
    assert found == [urljoin(base, t) if t else base for t in targets] + [None, None, None, "http://a/g", "http://a/?y", None]

    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://bad.com/de/x", link.format("index.html")), (2, "http://one.net/a/b", link.format("index.html")), (3, "http://two.net/a/b", link.format("../c")), (4, "http://bad.com/de/index.html", None), (5, "http://bad.com/fr", link.format("de/x"))]
    judged = url_filters.judged_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "bad.com", "/de/")])
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "block"}


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(80, 16))
    vectors = np.concatenate([base, base[:40] + draw.normal(size=(40, 16)) * 0.2, base[:20]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None] * 16), (204, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.9, border=1.0).collect()}
    assert [found[i].n_links for i in range(len(unit))] == linked.sum(1).tolist()
    assert all(found[i].component_id == found[j].component_id for i, j in np.argwhere(linked).tolist())
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(200, 205))


def test_held_out_languages_and_toxicity(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    aside = language_id.held_out(F.col("doc_id"), 5, 0)
    found = language_id.predicted_languages(docs, language_id.fit_language_model(docs.where(~aside))).where(aside).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    model = toxicity.fit_toxicity_model(docs, labels.where(~aside))
    scored = toxicity.toxicity_scores(docs, model).where(aside).join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in scored if r.toxic == kind] for kind in (1, 0))
    assert np.mean([s >= 0.3 for s in toxic]) > 0.5 and np.mean([s >= 0.3 for s in clean]) < 0.05


def test_rare_languages_are_learned(spark):
    draw = random.Random(4)
    # Made-up languages, each with its own letters.
    letters = {"aa": "abcde", "bb": "fghij", "rare": "vwxyz"}
    rows = [(i, " ".join("".join(draw.choices(letters[name], k=5)) for _ in range(30)), name) for i, name in enumerate(["aa"] * 3000 + ["bb"] * 1500 + ["rare"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs, sample=200)
    found = language_id.predicted_languages(docs, model).join(docs, "doc_id").collect()
    assert all(r.lang_pred == r.lang and r.score > 0.5 for r in found)


def test_rarely_used_toxic_wording_has_neighbours(spark):
    # Made-up words stand for insults; each occurs in two examples only.
    draw = random.Random(5)
    plain = [" ".join(draw.choices([f"w{i}" for i in range(300)], k=12)) for _ in range(90)]
    rows = [(i, f"{t} slur{i // 2} curse{i // 2}" if i < 40 else t) for i, t in enumerate(plain)] + [(90, "slur3 curse3 w1"), (91, "w2 w3 w4"), (92, "unseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity_model(docs, spark.createDataFrame([(i, int(i < 40)) for i in range(90)], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, model).collect()}
    assert set(found[90].evidence[:2]) == {6, 7} and found[90].score > found[91].score
    assert found[91].evidence and not found[92].evidence


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, data_dir):
    folder = os.path.join(data_dir, "odd")
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs.limit(0), docs):
            kept = stage(spark, rows, folder)
            assert name == "packing" or kept.columns == docs.columns
            assert (kept.count() > 0) == (rows is docs)


def test_pipeline_loses_no_text_and_keeps_no_copy(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(1, a), (2, a.upper()), (1, b), (3, c), (3, c), (None, d), (None, d), (None, c), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string").repartition(3)
    kept = corpus_pipeline.without_copies(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.where("text is not null").collect()) == [(0, d), (1, b), (2, a.upper()), (3, c)]
    assert kept.where("text is null").count() == 1 and kept.columns == docs.columns

    near = spark.createDataFrame([(1, a), (2, a + " end"), (3, b), (4, b + " end"), (4, d), (None, a)], "doc_id long, text string")
    kept = corpus_pipeline.without_near_copies(spark, near, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, a), (1, a), (3, b), (4, b + " end"), (4, d)]


def test_beginnings_longer_than_their_word_are_counted_but_make_no_terms():
    texts = ["the cat then sat", "The theme of catalogues", "catalogue cat thematic", "a them theme", ""]
    parts = [{(n, w[:n]) for w in t.lower().split() for n in (None, *toxicity.BEGINNINGS)} for t in texts]
    _, data, offsets = next(text_slices(pa.array(texts)))
    with np.errstate(over="ignore"):
        rows, hashes = toxicity._terms(data, offsets)
    terms = [set(hashes[rows == i].tolist()) for i in range(len(texts))]
    assert [len(t) for t in terms] == [5, 9, 9, 5, 0]
    for i, j in itertools.product(range(len(texts)), repeat=2):
        assert sum(1 + h % 4 for h in terms[i] & terms[j]) == len(parts[i] & parts[j])


def test_nearest_examples_are_found_without_comparing_all(monkeypatch):
    # Random vectors in groups, so that blocks differ and some are skipped.
    draw = np.random.default_rng(3)
    monkeypatch.setattr(toxicity, "BLOCK", 16)
    terms, examples = 300, 400
    rows = np.zeros((examples, terms), np.float32)
    for i in range(examples):
        at = draw.choice(60, 25, replace=False) + 60 * (i % 5)
        rows[i, at] = draw.random(25)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    order = toxicity.alike_together(examples, *np.nonzero(rows), rows[np.nonzero(rows)])
    assert sorted(order) == list(range(examples))
    rows = rows[order]
    example, term = np.nonzero(rows)
    index = toxicity.ExampleIndex(terms, examples, example, term, rows[example, term])
    asked = rows[:50] * 0.5 + rows[50:100] * 0.5
    row, term = np.nonzero(asked)
    found = index.cosines(50, row, term, asked[row, term], 15)
    exact = asked @ rows.T
    assert np.allclose(np.sort(found, 1)[:, -15:], np.sort(exact, 1)[:, -15:], atol=2e-5)
    row, term = np.nonzero(rows)
    found, exact = index.cosines(examples, row, term, rows[row, term], 1), rows @ rows.T
    assert np.allclose(found.max(1), exact.max(1), atol=2e-5) and (found < exact - 1e-3).any()


def test_index_is_built_in_little_more_than_its_own_memory():
    draw = np.random.default_rng(7)
    n, terms = 4_000_000, 50_000
    term = draw.integers(0, terms, n, np.int32)
    term[::10] %= 5  # common terms
    example, weight = draw.integers(0, 4000, n, np.int32), draw.random(n, np.float32)
    tracemalloc.start()
    index = toxicity.ExampleIndex(terms, 4000, example, term, weight)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * (index.example.nbytes + index.weight.nbytes)
    order = np.argsort(term, kind="stable")
    order = order[term[order] >= 5]
    assert (index.example == example[order]).all() and (index.weight == weight[order]).all()
    assert (index.length == np.bincount(term[order], minlength=terms)).all()


def test_freed_memory_goes_back_to_the_system():
    resident = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")
    pieces = [np.ones(1000) for _ in range(20_000)]
    del pieces[:-1]  # the last one keeps the C library from shrinking its heap by itself
    before = resident()
    batches.release_memory()
    assert before - resident() > 100_000_000


def test_python_workers_keep_no_freed_memory_after_a_partition(spark, tmp_path):
    note = tmp_path / "worker"

    def resident(pid: int | str) -> int:
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    def keep(column: pa.Array) -> np.ndarray:
        note.write_text(f"{os.getpid()} {resident(os.getpid())}")
        pieces = [np.ones(1000) for _ in range(25_000)]
        batches.last_piece = pieces[-1]  # keeps the C library from shrinking its heap by itself
        return np.ones(len(column), bool)

    rows = spark.createDataFrame([(1, "a")], "doc_id long, text string").coalesce(1)
    assert batches.rows_where(rows, keep).collect() == rows.collect()
    pid, before = note.read_text().split()
    assert resident(pid) - int(before) < 100_000_000
