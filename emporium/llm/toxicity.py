"""Toxicity of texts by the votes of the most similar labelled examples.

Texts are compared by the cosine of TF-IDF vectors over all words and word
beginnings of the examples; terms that toxic examples clearly prefer weigh
more. An inverted index keeps each term's weights in the examples. It is cut into
blocks of examples alike, and knows each common term's largest weight in a block:
a block that can't hold any of a text's nearest examples is skipped. Neighbours
vote by their similarity, and the votes are calibrated on the examples
themselves, each judged by the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.folds import ship_package
from emporium.llm.batches import map_batches, ranges, release_memory, rows_where, sample_of
from emporium.llm.shingles import mix, span_hashes, span_sums, text_slices, word_spans

#: Labelled documents of each kind that serve as examples.
EXAMPLES = 2000
NEIGHBOURS = 15
#: Terms in more than this share of a block's examples are held as full rows there, others as lists.
COMMON = 0.06
#: Examples in a block of the index, about.
BLOCK = 900
#: Texts compared at once.
TEXTS = 512
#: List entries added up at once.
ENTRIES = 1 << 17
#: Lengths in bytes of the word beginnings that are terms too, so that inflected forms meet; three at most.
BEGINNINGS = (4, 5, 6)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every term in a slice of texts, words first.

    A beginning longer than its word is the word again. It makes no term of its
    own: the last two bits of a word's hash count such beginnings.
    """
    starts, ends = word_spans(data, offsets)
    sums, lengths = span_sums(data), ends - starts
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    again = sum((lengths < n).astype(np.uint64) for n in BEGINNINGS)
    rows, hashes = [row], [span_hashes(sums, starts, ends) & ~np.uint64(3) | again]
    for n in BEGINNINGS:
        long = np.flatnonzero(lengths >= n)
        rows.append(row[long])
        hashes.append(mix(span_hashes(sums, starts[long], starts[long] + n) + np.uint64(n)) & ~np.uint64(3))
    return np.concatenate(rows), np.concatenate(hashes)


class Vocabulary:
    """Terms as ascending hashes, found by the table of their leading bits."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms

    def __getstate__(self) -> dict:
        return {"terms": self.terms}  # tasks make the table anew, which is quicker than sending it

    @cached_property
    def first(self) -> np.ndarray:
        """For all values of the leading bits, the first term that has them or follows."""
        counts = np.bincount((self.terms >> np.uint64(43)).astype(np.int64), minlength=1 << 21)
        return (np.cumsum(counts) - counts).astype(np.int32)

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are terms, and their numbers."""
        at, term = np.arange(len(hashes)), self.first[(hashes >> np.uint64(43)).astype(np.int64)]
        places, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        while len(at):
            inside = term < len(self.terms)
            if not inside.all():
                at, term, hashes = at[inside], term[inside], hashes[inside]
            held = self.terms[term]
            own = held == hashes
            places.append(at[own])
            numbers.append(term[own])
            more = np.flatnonzero(held < hashes)
            at, term, hashes = at[more], term[more] + 1, hashes[more]
        return np.concatenate(places), np.concatenate(numbers)

    def found(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, term number, count)`` of every term that occurs in a slice of texts, rows ascending."""
        with np.errstate(over="ignore"):
            rows, hashes = _terms(data, offsets)
        at, term = self.numbers(hashes)
        n = max(len(self.terms), 1)
        keys, counts = np.unique(rows[at] * n + term, return_counts=True)
        return keys // n, keys % n, counts


class ExampleIndex:
    """The weights of each term in the examples, given as ``(example, term, weight)``."""

    def __init__(self, terms: int, examples: int, example: np.ndarray, term: np.ndarray, weight: np.ndarray):
        self.examples = examples
        sizes = np.array([len(b) for b in np.array_split(np.arange(examples), max(1, examples // BLOCK))])
        self.cuts = np.concatenate([[0], np.cumsum(sizes)])
        block = np.repeat(np.arange(len(sizes)), sizes)
        held = np.zeros((len(sizes), terms), np.int32)
        for a in range(0, len(term), ENTRIES):  # in parts, as handling all entries at once takes several times their memory
            np.add.at(held, (block[example[a : a + ENTRIES]], term[a : a + ENTRIES]), 1)
        common = held > COMMON * sizes[:, None]
        self.place = np.where(common, np.cumsum(common, 1, np.int32) - 1, -1)
        self.rows = [np.zeros((int(c.sum()), n), np.float32) for c, n in zip(common, sizes)]
        self.length = np.where(common, 0, held).sum(0)
        self.start = np.cumsum(self.length) - self.length
        listed = int(self.length.sum())
        self.example, self.weight = np.empty(listed, np.int32), np.empty(listed, np.float32)
        end = self.start.copy()  # of each list, as far as it is filled
        for a in range(0, len(term), ENTRIES):
            e, t, w = (x[a : a + ENTRIES] for x in (example, term, weight))
            own = block[e]
            place = self.place[own, t]
            for i in np.unique(own):
                full = (own == i) & (place >= 0)
                self.rows[i][place[full], e[full] - self.cuts[i]] = w[full]
            order = np.flatnonzero(place < 0)
            order = order[np.argsort(t[order], kind="stable")]
            t = t[order]
            at = end[t] + np.arange(len(t)) - np.searchsorted(t, t)
            self.example[at], self.weight[at] = e[order], w[order]
            end += np.bincount(t, minlength=terms)
        self.most = [rows.max(1) for rows in self.rows]

    def cosines(self, n: int, row: np.ndarray, term: np.ndarray, weight: np.ndarray, wanted: int) -> np.ndarray:
        """A row for each of ``n`` unit vectors, rows ascending, and a column per example.

        Those of the ``wanted`` nearest examples are exact; of others, the common
        terms may be missing.
        """
        some = np.flatnonzero(self.length[term])
        found = self._listed(n, row[some], term[some], weight[some])
        blocks = [found[:, a:b] for a, b in zip(self.cuts[:-1], self.cuts[1:])]
        vectors, bound = [], np.empty((n, len(blocks)), np.float32)
        for i, block in enumerate(blocks):
            place = self.place[i][term]
            full = np.flatnonzero(place >= 0)
            vectors.append(np.zeros((n, len(self.rows[i])), np.float32))
            vectors[i][row[full], place[full]] = weight[full]
            bound[:, i] = vectors[i] @ self.most[i] + block.max(1) + 1e-4
        nearest = bound.argmax(1)
        for i, block in enumerate(blocks):
            rows = np.flatnonzero(nearest == i)
            block[rows] += vectors[i][rows] @ self.rows[i]
        least = np.partition(found, -wanted, 1)[:, -wanted] if found.shape[1] > wanted else np.zeros(n)
        for i, block in enumerate(blocks):
            rows = np.flatnonzero((nearest != i) & (bound[:, i] >= least))
            block[rows] += vectors[i][rows] @ self.rows[i]
        return np.round(found, 5)  # equal examples stay equal, however the sums were cut

    def _listed(self, n: int, row: np.ndarray, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The part of the cosines that comes from terms held as lists."""
        found = np.zeros((n, self.examples), np.float32)
        lengths = self.length[term]
        ends = np.cumsum(lengths)
        a = 0
        while a < len(row):
            b = max(a + 1, int(np.searchsorted(ends, ends[a] - lengths[a] + ENTRIES, "right")))
            at = ranges(self.start[term[a:b]], lengths[a:b])
            first, last = int(row[a]), int(row[b - 1]) + 1
            cells = self.example[at] + np.repeat((row[a:b] - first) * self.examples, lengths[a:b])
            sums = np.bincount(cells, self.weight[at] * np.repeat(weight[a:b], lengths[a:b]), (last - first) * self.examples)
            found[first:last] += sums.reshape(last - first, self.examples)
            a = b
        return found


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    importance: np.ndarray  # per term
    index: ExampleIndex | None
    toxic: np.ndarray  # per example
    share: np.ndarray  # labelled documents that each example stands for
    doc_ids: np.ndarray
    base: float  # share of toxic documents among those without any term
    slope: float = 1.0
    shift: float = 0.0

    def vectors(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, term, weight)`` of a slice of texts, each row of length 1."""
        row, term, count = self.vocabulary.found(data, offsets)
        weight = (1 + np.log(count)) * self.importance[term]
        return row, term, (weight / np.sqrt(np.bincount(row, weight * weight))[row]).astype(np.float32)

    def votes(self, texts: pa.Array, themselves: bool = False) -> Iterator[tuple[int, float, np.ndarray]]:
        """``(row, vote, nearest examples)`` of the texts that share a term with any example; of equally near ones the first.

        With ``themselves``, the texts are the examples, and none votes on itself.
        """
        slices = ((first + a, data, offsets[a : a + TEXTS + 1]) for first, data, offsets in text_slices(texts) for a in range(0, len(offsets) - 1, TEXTS))
        for start, data, offsets in slices:
            vectors = self.vectors(data[offsets[0] : offsets[-1]], offsets - offsets[0])
            cosines = self.index.cosines(len(offsets) - 1, *vectors, NEIGHBOURS + themselves)
            for row, near in enumerate(cosines, start):
                if themselves:
                    near[row] = 0
                least = np.partition(near, -NEIGHBOURS)[-NEIGHBOURS] if len(near) >= NEIGHBOURS else 0.0
                best = np.flatnonzero(near >= max(least, 1e-5))
                best = best[np.argsort(-near[best], kind="stable")][:NEIGHBOURS]
                if len(best):
                    votes = near[best] * self.share[best]
                    yield row, float(votes @ self.toxic[best] / votes.sum()), best

    def calibrated(self, vote: float) -> float:
        p = min(max(vote, 0.001), 0.999)
        return float(1 / (1 + np.exp(-(self.slope * np.log(p / (1 - p)) + self.shift))))

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Each text's chance of being toxic and the ``doc_id`` of the examples that say so."""
        scores, evidence = np.full(len(texts), self.base), [[] for _ in range(len(texts))]
        if self.index is not None:
            for row, vote, best in self.votes(texts):
                scores[row] = self.calibrated(vote)
                evidence[row] = self.doc_ids[best].tolist()
        return scores, evidence


def _example_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct terms of each example."""
    with np.errstate(over="ignore"):
        for _, data, offsets in text_slices(texts):
            rows, hashes = _terms(data, offsets)
            hashes = hashes[np.argsort(rows, kind="stable")]
            for own in np.split(hashes, np.cumsum(np.bincount(rows, minlength=len(offsets) - 1))[:-1]):
                yield np.unique(own)


def alike_together(examples: int, example: np.ndarray, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """An order of the examples in which those that share many terms are near each other.

    The examples are halved along the direction in which they differ most, and
    so is each half, down to the size of a block. An eighth of the terms tells
    enough for that.
    """
    some = term % 8 == 0
    example, term, weight = example[some], term[some], weight[some]
    done, todo = [], [np.arange(examples)]
    while todo:
        part = todo.pop()
        if len(part) <= BLOCK:
            done.append(part)
            continue
        inside = np.zeros(examples, bool)
        inside[part] = True
        own = inside[example]
        e, t, w = np.searchsorted(part, example[own]), term[own], weight[own]
        along = np.cos(np.arange(len(part)) * 1.7)  # any start will do
        for _ in range(12):
            along = along - along.mean()
            along = np.bincount(e, w * np.bincount(t, w * along[e])[t], len(part))
            along /= np.abs(along).max() + 1e-12
        order = np.argsort(along, kind="stable")
        todo += [np.sort(part[order[len(part) // 2 :]]), np.sort(part[order[: len(part) // 2]])]
    return np.concatenate(done)


def preference(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How surely toxic examples prefer each term, as a normal score of its numbers of toxic and clean examples; 1 at least."""
    pooled = (toxic + clean) / (n_toxic + n_clean)
    spread = np.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / max(1, n_clean)) + 1e-12)
    return np.maximum((toxic / n_toxic - clean / max(1, n_clean)) / spread, 1.0) if n_clean else np.ones(len(toxic))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from the rows of ``labels`` (``doc_id``, ``toxic``) with a label of 0 or 1 and a document.

    Up to ``examples`` documents of each label are examples; document
    frequencies of their terms are counted over all ``docs``.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labelled = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    chosen = sample_of(labelled.where("toxic = 1"), examples).union(sample_of(labelled.where("toxic = 0"), examples))
    rows = texts.join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")  # 2 * `examples` rows at most
    label = rows.column("toxic").to_numpy()
    own = list(_example_terms(rows.column("text"))) if label.sum() else []
    some = np.array([len(t) > 0 for t in own], bool)
    if not some.any():
        return ToxicityModel(Vocabulary(np.zeros(0, np.uint64)), np.zeros(0), None, np.zeros(0), np.zeros(0), np.zeros(0, np.int64), sizes.get(1, 0) / max(1, sum(sizes.values())))
    n_toxic = int(label.sum())
    terms, held = np.unique(np.concatenate(own), return_counts=True)
    toxic = np.zeros(len(terms))
    for i in np.flatnonzero(label):
        toxic[np.searchsorted(terms, own[i])] += 1
    del own
    release_memory()
    weight = preference(toxic, held - toxic, n_toxic, len(label) - n_toxic)
    weight *= np.sqrt(1 + (terms & np.uint64(3)))  # in a product of two vectors, a term counts as often as it stands for a word or beginning
    vocabulary = Vocabulary(terms)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(vocabulary.terms) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text"), 1 << 18):  # small enough for the processor's cache
                seen[:-1] += np.bincount(vocabulary.found(data, offsets)[1], minlength=len(seen) - 1)
            seen[-1] += batch.num_rows
        met = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(seen[met])], ["term", "n"])

    counts = np.zeros(len(terms) + 1)
    found = map_batches(texts.select("text"), frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()  # a row per term
    counts[found.column("term").to_numpy()] = found.column("n").to_numpy()
    weight *= np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1

    share = np.where(label == 1, sizes[1] / n_toxic, sizes.get(0, 0) / max(1, len(label) - n_toxic))
    none = ~some if not some.all() else some
    base = float((label * share)[none].sum() / share[none].sum())
    rows, label, share = rows.filter(pa.array(some)), label[some].astype(float), share[some]
    model = ToxicityModel(vocabulary, weight, None, label, share, rows.column("doc_id").to_numpy(), base)
    vectors = []
    for start, data, offsets in text_slices(rows.column("text")):
        row, term, w = model.vectors(data, offsets)
        vectors.append(((row + start).astype(np.int32), term.astype(np.int32), w))
    columns = [list(c) for c in zip(*vectors)]
    del vectors, row, term, w
    example, term, w = (np.concatenate(columns.pop(0)) for _ in range(3))  # each column's parts go before the next is joined
    release_memory()
    order = alike_together(len(label), example, term, w)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    example = place[example]
    model.index = ExampleIndex(len(terms), len(label), example, term, w)
    del example, term, w
    model.toxic, model.share, model.doc_ids = model.toxic[order], model.share[order], model.doc_ids[order]
    rows = rows.take(pa.array(order))
    release_memory()
    votes = np.full(len(label), base)
    for row, vote, _ in model.votes(rows.column("text"), themselves=True):
        votes[row] = vote
    model.slope, model.shift = _calibration(votes, model.toxic, model.share)
    del rows
    release_memory()
    return model


def _calibration(votes: np.ndarray, toxic: np.ndarray, share: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift that fit the votes' log-odds to the labels by weighted logistic regression."""
    p = np.clip(votes, 0.001, 0.999)
    x = np.stack([np.log(p / (1 - p)), np.ones(len(p))], 1)
    at = np.array([1.0, 0.0])
    for _ in range(rounds):
        q = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        pull = 0.01 * share.sum() * (at - [1, 0])  # keeps the fit near the votes where examples are few or all agree
        slope = x.T @ (x * (share * q * (1 - q))[:, None]) + np.eye(2) * 0.01 * share.sum()
        at = at - np.linalg.solve(slope, x.T @ (share * (q - toxic)) + pull)
    return float(max(at[0], 0.05)), float(at[1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) for every row, from the text alone.

    Null, empty and other texts that share no term with the examples get the
    share of toxic documents among examples without words, or among all if
    there are none, and no evidence.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by the number of examples

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = shared.value.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), task, "doc_id long, score double, evidence array<long>")


def not_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rows_where(docs, lambda texts: shared.value.score(texts)[0] < limit)
