"""Language identification by sparse multinomial logistic regression.

Features are the 2- and 3-byte n-grams of the lower-cased UTF-8 text, hashed,
each weighted by its share of the text's n-grams times its inverse document
frequency. The weights are learned by follow-the-regularised-leader with an
elastic-net penalty; a temperature fitted on texts set aside turns the outputs
into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.folds import ship_package
from emporium.llm.batches import map_batches, release_memory, rows_where
from emporium.llm.shingles import text_slices

FEATURES = 1 << 16
#: The classifier is fitted on about this many labelled documents, dealt to all languages; document frequencies are counted over all of them.
SAMPLE = 5000
#: Documents to learn from in each language that has them, however many languages there are.
LEAST = 20
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The hashed n-gram that begins at each byte, for n = 2 and 3; ``FEATURES`` where the text ends before."""
    low = np.concatenate([_LOWER[data], np.zeros(2, np.uint32)])
    pair = low[:-2] | low[1:-1] << np.uint32(8)
    ends = offsets[1:][np.diff(offsets) > 0]
    for n, value in ((2, pair), (3, pair | low[2:] << np.uint32(16))):
        found = ((value + np.uint32(n << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(16)
        for back in range(1, n):
            at = ends - back
            found[at[at >= 0]] = FEATURES
        yield found


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # FEATURES + 1 rows, a column per language; inverse document frequency included
    bias: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row per text and a column per language; all zero where a text has no letter."""
        out = np.zeros((len(texts), len(self.languages)))
        with np.errstate(over="ignore"):
            for row, data, offsets in text_slices(texts):
                lengths = np.diff(offsets)
                some = np.flatnonzero(lengths > 0)
                if not len(some):
                    continue
                total, count = np.zeros((len(some), len(self.languages))), np.maximum(2 * lengths[some] - 3, 1)
                for found in _grams(data, offsets):
                    for c in range(len(self.languages)):
                        total[:, c] += np.add.reduceat(self.weights[c][found], offsets[some], dtype=np.float64)
                logits = (total / count[:, None] + self.bias) / self.temperature
                p = np.exp(logits - logits.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                letters = np.logical_or.reduceat(_IS_LETTER[data], offsets[some])
                for i in np.flatnonzero(~letters):
                    a, b = offsets[some[i]], offsets[some[i] + 1]
                    letters[i] = any(map(str.isalpha, data[a:b].tobytes().decode("utf-8", "replace")))
                out[row + some[letters]] = p[letters]
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` with 0 for no text or no letter."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        p = self.probabilities(texts)
        best, score = p.argmax(1), p.max(1)
        return [self.languages[b] if s > 0 else UNDETERMINED for b, s in zip(best.tolist(), score.tolist())], score


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(FEATURES + 1, np.int64)
    with np.errstate(over="ignore"):
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                row = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
                for found in _grams(data, offsets):
                    keys = np.sort(row * np.uint64(FEATURES + 1) + found)
                    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
                    seen += np.bincount((keys[new] % np.uint64(FEATURES + 1)).astype(np.int64), minlength=FEATURES + 1)
    some = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["feature", "n"])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's n-grams and their shares."""
    with np.errstate(over="ignore"):
        for batch in batches:
            names, features, shares = batch.column("lang"), [], []
            for _, data, offsets in text_slices(batch.column("text")):
                grams = list(_grams(data, offsets))
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    found, n = np.unique(np.concatenate([g[a:b] for g in grams]), return_counts=True)
                    own = found < FEATURES
                    features.append(found[own].astype(np.int32))
                    shares.append(n[own] / max(1, 2 * (b - a) - 3))
            yield pa.RecordBatch.from_arrays([names, pa.array(features, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float64()))], ["lang", "features", "shares"])


def follow_the_regularised_leader(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, *, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1, epochs: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Weights (a row per language) and bias, learned text by text; the L1 penalty keeps most weights at zero."""
    z, n = np.zeros((2, FEATURES, classes))
    bias = np.zeros(classes)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    for _ in range(epochs):
        for (at, value), label in zip(texts, labels):
            w = weights(z[at], n[at])
            logits = value @ w + bias
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[label] -= 1
            g = value[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
            bias -= 0.01 * error
    return weights(z, n).T, bias


def dealt_sample(sizes: dict[str, int], sample: int) -> dict[str, int]:
    """How many documents of each language to learn from: all of the rare ones, equally many of the others."""
    drawn, left = {}, sample
    for i, (name, size) in enumerate(sorted(sizes.items(), key=lambda x: x[1])):
        drawn[name] = min(size, max(LEAST, left // (len(sizes) - i)))
        left -= drawn[name]
    return drawn


def fit_language_model(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from the rows of ``doc_id``, ``text``, ``lang`` in which neither text nor language is null.

    Rare languages are learned too; the temperature is fitted to the languages' true shares.
    """
    ship_package(docs.sparkSession)
    known = docs.where("text is not null and lang is not null and doc_id is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # a row per language
    total = sum(sizes.values())
    frequency = np.zeros(FEATURES)
    for r in map_batches(known.select("text"), _document_frequencies, "feature long, n long").where(F.col("feature") < FEATURES).groupBy("feature").agg(F.sum("n").alias("n")).toLocalIterator():
        frequency[r.feature] = r.n
    idf = np.log((1 + total) / (1 + frequency)) + 1
    part = 1 << 40
    limits = [{"lang": name, "below": n * part // sizes[name]} for name, n in dealt_sample(sizes, sample).items()]
    limits = pa.Table.from_pylist(limits, pa.schema([("lang", pa.string()), ("below", pa.int64())]))  # a list would start further Python workers
    limits = F.broadcast(docs.sparkSession.createDataFrame(limits))
    chosen = known.join(limits, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(part)) < F.col("below")).select("lang", "text")
    rows = map_batches(chosen, _counts, "lang string, features array<int>, shares array<double>").toArrow().combine_chunks()  # about `sample` rows
    names = rows.column("lang").to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((0, FEATURES + 1), np.float32), np.zeros(0), 1.0)
    scale = 20.0  # brings the shares near 1
    features, shares = (rows.column(c).chunk(0) for c in ("features", "shares"))
    at = features.offsets.to_numpy()
    features, shares = features.values.to_numpy(), shares.values.to_numpy()
    texts = [(features[a:b], shares[a:b] * idf[features[a:b]] * scale) for a, b in zip(at[:-1], at[1:])]
    number = {name: i for i, name in enumerate(languages)}
    labels = np.array([number[n] for n in names])
    order = np.random.default_rng(0).permutation(len(names))
    count = np.bincount(labels)
    aside = np.concatenate([order[labels[order] == i][: n // 5] for i, n in enumerate(count)])  # a fifth of each language
    used = order[~np.isin(order, aside)]
    share = np.array([sizes[name] for name in languages]) / count
    w, bias = follow_the_regularised_leader([texts[i] for i in used], labels[used], len(languages))
    temperature = 1.0
    if len(aside):
        logits = np.array([value @ w[:, at].T + bias for at, value in (texts[i] for i in aside)])

        def loss(t: float) -> float:
            x = logits / t
            losses = np.log(np.exp(x - x.max(1, keepdims=True)).sum(1)) + x.max(1) - x[np.arange(len(x)), labels[aside]]
            return float(np.average(losses, weights=share[labels[aside]]))

        temperature = min(np.geomspace(0.05, 20, 121), key=loss)
    del rows, features, shares, texts
    release_memory()
    return LanguageModel(languages, np.pad(w * idf * scale, ((0, 0), (0, 1))).astype(np.float32), bias, float(temperature))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that is never learned from; a missing id doesn't."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def predicted_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``, from the text alone.

    Texts that are null or have no letter get ``und`` and 0.
    """
    ship_package(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), task, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages with a probability of ``least`` or more."""
    ship_package(docs.sparkSession)
    return rows_where(docs, lambda texts: model.predict(texts)[1] >= least)
