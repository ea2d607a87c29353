"""Ranked search for the documents that best match each query text.

:func:`write_index` stores documents in blocks. A block has one bitmap of its
documents for every bit of a Bloom signature, and the documents' terms with
their counts. To search, the bitmaps of a term's bits are laid over each other:
what remains contains all documents with that term, and a few without. Summed
with the terms' weights this gives no document less than its score, so only
documents whose sum reaches the worst result held so far are scored exactly.

A term also enters the signature as "at least twice", "at least 4 times" and so
on, which keeps the sums close to the scores. Documents share a block with
others of similar length, so all signatures are about equally full. Terms are
told apart by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.folds import ship_package
from emporium.llm.shingles import mix, powers, text_slices

#: Documents in a block, and how many times more terms its largest may have than its smallest.
BLOCK_DOCS, SPREAD = 512, 2
#: Bits of a signature for every term in it, and bits set for one term.
BITS_PER_TERM, BITS_SET = 10, 3
#: Occurrences from which a term enters the signature again.
LEVELS = (1, 2, 4, 8)
#: Query texts that are searched for together.
ITEMS_AT_ONCE = 1000

_SALTS = [np.uint64(0xA24BAED4963EE407 * (i + 1) % (1 << 64)) for i in range(len(LEVELS) * BITS_SET)]
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_AS = np.arange(1, 257, dtype=np.uint64)
_AS[ord("A") : ord("Z") + 1] = _AS[ord("a") : ord("z") + 1]


def _term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms (runs of letters, digits and anything beyond ASCII) and the row of each."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_TERM[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    base, inverse = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_AS[data] * base, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def counted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(terms, counts, starts, lengths)``: row ``i`` has the ascending ``terms[starts[i]:starts[i+1]]`` and ``lengths[i]`` terms with repeats."""
    terms, counts, distinct, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    with np.errstate(over="ignore"):
        for _, data, offsets in text_slices(texts):
            n = len(offsets) - 1
            if not len(data):
                distinct.append(np.zeros(n, np.int64))
                lengths.append(np.zeros(n, np.int64))
                continue
            hashes, rows = _term_hashes(data, offsets)
            order = np.argsort(hashes)
            order = order[np.argsort(rows[order], kind="stable")]
            hashes, rows = hashes[order], rows[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(hashes)]
            at = np.flatnonzero(new)
            terms.append(hashes[at])
            counts.append(np.diff(np.append(at, len(hashes))))
            distinct.append(np.bincount(rows[at], minlength=n))
            lengths.append(np.bincount(rows, minlength=n))
    return np.concatenate(terms), np.concatenate(counts), np.cumsum(np.concatenate(distinct)), np.concatenate(lengths)


def _bits(terms: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The bits of a signature of ``size`` bits that stand for ``terms`` occurring ``LEVELS[level]`` times."""
    with np.errstate(over="ignore"):
        for salt in _SALTS[level * BITS_SET : (level + 1) * BITS_SET]:
            yield (mix(terms ^ salt) % np.uint64(size)).astype(np.int64)


def _signatures(terms: np.ndarray, counts: np.ndarray, docs: np.ndarray, n: int) -> np.ndarray:
    """One bitmap of ``n`` documents for every bit of their signatures."""
    entries = sum(np.bincount(docs[counts >= times], minlength=n) for times in LEVELS)
    size = BITS_PER_TERM * max(1, int(entries.max()))
    bitmaps = np.zeros((size, -(-n // 8)), np.uint8)
    for level, times in enumerate(LEVELS):
        often = counts >= times
        for bit in _bits(terms[often], level, size):
            np.bitwise_or.at(bitmaps, (bit, docs[often] >> 3), np.uint8(128) >> (docs[often] & 7).astype(np.uint8))
    return bitmaps


_INDEX = "doc_ids array<long>, lengths array<int>, ends array<int>, terms array<long>, counts array<int>, bitmaps binary"


def write_index(docs: DataFrame, path: str) -> None:
    """Write the index of all ``docs`` (``doc_id``, ``text``; other columns are ignored) to the folder ``path``.

    Null, empty and repeated rows are documents like any other.
    """
    ship_package(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts, starts, lengths = counted_terms(batch.column("text"))
            distinct = np.diff(starts)
            order = np.argsort(distinct, kind="stable")
            size = distinct[order]
            first = 0
            while first < len(order):
                last = min(first + BLOCK_DOCS, int(np.searchsorted(size, max(64, SPREAD * size[first]), "right")))
                rows = order[first:last]
                at = np.concatenate([np.arange(starts[r], starts[r + 1]) for r in rows])
                docs_of = np.repeat(np.arange(len(rows)), distinct[rows])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column("doc_id").take(pa.array(rows)).to_pylist()], pa.list_(pa.int64())),
                        pa.array([lengths[rows]], pa.list_(pa.int32())),
                        pa.array([np.cumsum(distinct[rows])], pa.list_(pa.int32())),
                        pa.array([terms[at].view(np.int64)], pa.list_(pa.int64())),
                        pa.array([counts[at]], pa.list_(pa.int32())),
                        pa.array([_signatures(terms[at], counts[at], docs_of, len(rows)).tobytes()], pa.binary()),
                    ],
                    ["doc_ids", "lengths", "ends", "terms", "counts", "bitmaps"],
                )
                first = last

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(task, _INDEX).write.parquet(path)


def _values(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False)


def _found(vocabulary: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` are in the ascending ``vocabulary``, and where."""
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    here = np.flatnonzero(vocabulary[at] == terms)
    return here, at[here]


def _statistics(index: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms with repeats, and how many documents hold each term of ``vocabulary``."""
    sizes = index.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                total += np.bincount(_found(vocabulary, _values(batch, "terms", row).view(np.uint64))[1], minlength=len(vocabulary))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "docs"])

    held = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select("terms").mapInArrow(task, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        held[term] = n
    return int(sizes[0]), int(sizes[1] or 0), held


def _share(count: np.ndarray | int, m: np.ndarray) -> np.ndarray:
    """How much of a term's weight a document gets that holds it ``count`` times; grows with ``count``."""
    return 1_000_000_000 * count // (1000 * count + 20 * m)


class _Search:
    """The best results of every item over the blocks of one task."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, vocabulary: np.ndarray, docs: int, length: int, top: int):
        self.items, self.vocabulary, self.docs, self.length, self.top = items, vocabulary, docs, length, top
        self.weights = [weights[i].astype(np.float64) for i in items]
        self.floor = np.ones(len(items), np.int64)  # a result needs a score of so much
        self.scores = [np.zeros(0, np.int64) for _ in items]
        self.ids = [np.zeros(0, np.int64) for _ in items]

    def _sums(self, shares: np.ndarray) -> np.ndarray:
        """The items' weighted sums over ``shares``, which has a row for every term; whole numbers far below 2^53, so exact."""
        return np.stack([w @ shares[i] for w, i in zip(self.weights, self.items)]).astype(np.int64)

    def block(self, ids: np.ndarray, lengths: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray, bitmaps: np.ndarray) -> None:
        n = len(ids)
        m = 50 + 50 * lengths * self.docs // self.length
        bitmaps = bitmaps.reshape(-1, -(-n // 8))
        most = np.zeros((len(self.vocabulary), n))
        before = 0
        for level, _ in enumerate(LEVELS):
            here = reduce(np.bitwise_and, (bitmaps[bit] for bit in _bits(self.vocabulary, level, len(bitmaps))))
            share = _share(LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else np.maximum(lengths, LEVELS[-1]), m)
            some = np.flatnonzero(here.any(1))
            most[some] += np.unpackbits(here[some], axis=1, count=n) * (share - before).astype(np.float64)
            before = share
        possible = self._sums(most) >= self.floor[:, None]
        wanted = possible.any(0)
        if not wanted.any():
            return
        at, term = _found(self.vocabulary, terms)
        doc = np.searchsorted(ends, at, "right")
        kept = wanted[doc]
        at, term, doc = at[kept], term[kept], doc[kept]
        exact = np.zeros((len(self.vocabulary), n))
        exact[term, doc] = _share(counts[at].astype(np.int64), m[doc])
        scores = self._sums(exact[:, wanted])
        good = possible[:, wanted] & (scores >= self.floor[:, None])
        ids = ids[wanted]
        for i in np.flatnonzero(good.any(1)).tolist():
            all_scores = np.concatenate([self.scores[i], scores[i, good[i]]])
            all_ids = np.concatenate([self.ids[i], ids[good[i]]])
            best = np.lexsort((all_ids, -all_scores))[: self.top]
            self.scores[i], self.ids[i] = all_scores[best], all_ids[best]
            if len(best) == self.top:
                self.floor[i] = self.scores[i][-1]


_NO_ID = np.iinfo(np.int64).max


def search(index: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` best documents of every row of ``items`` (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``index`` is a table by :func:`write_index`. A term's weight is
    ``floor(1000 * ln((2N + 2) / (2d + 1)))`` with ``d`` of ``N`` documents
    holding it; a document gets the more of it the more often it holds the term
    and the shorter it is. Equal scores rank by ``doc_id``, missing ids last.
    Documents without a term of the item are no results, so an item without
    terms has none. Rows of ``items`` are searched for one by one, even if
    their ids repeat.
    """
    spark = index.sparkSession
    ship_package(spark)
    schema = "item_id long, rank int, doc_id long, score long"
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    parts = [_search_block(index, items.where(block == i).select(F.col("item_id").cast("long"), "text").collect(), top) for i in range(blocks)]
    return reduce(DataFrame.unionAll, parts, spark.createDataFrame([], schema)).to(spark.createDataFrame([], schema).schema)


def _search_block(index: DataFrame, items: list, top: int) -> DataFrame:
    terms, _, starts, _ = counted_terms(pa.array([r.text for r in items], pa.string()))
    names = [r.item_id for r in items]
    vocabulary = np.unique(terms)
    if not len(vocabulary):
        vocabulary = np.zeros(1, np.uint64)
    docs, length, held = _statistics(index, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * d + 1))) for d in held.tolist()])
    places = np.searchsorted(vocabulary, terms)
    wanted = [places[a:b] for a, b in zip(starts[:-1], starts[1:])]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Search(wanted, weights, vocabulary, docs, max(1, length), top)
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.array([_NO_ID if i is None else i for i in batch.column("doc_ids")[row].as_py()], np.int64)
                found.block(
                    ids,
                    _values(batch, "lengths", row).astype(np.int64),
                    _values(batch, "ends", row),
                    _values(batch, "terms", row).view(np.uint64),
                    _values(batch, "counts", row),
                    np.frombuffer(batch.column("bitmaps")[row].as_buffer(), np.uint8),
                )
        sizes = [len(s) for s in found.scores]
        item = np.repeat(np.arange(len(names)), sizes)
        ids = np.concatenate([np.zeros(0, np.int64), *found.ids])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array([names[i] for i in item.tolist()], pa.int64()), pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate([np.zeros(0, np.int64), *found.scores]))],
            ["item", "item_id", "doc_id", "score"],
        )

    best = index.mapInArrow(task, "item long, item_id long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
