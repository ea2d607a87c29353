"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are taken as whole numbers, so results do not depend on how rows
are dealt to tasks. The nearest entry is found by Orchard's search: every entry
keeps the others sorted by distance; from the entry at hand its list is walked,
a nearer entry takes over with its own list, entries seen before are passed
over, and the walk ends beyond twice the distance at hand, where no nearer
entry can lie. The result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.folds import ship_package

#: Larger whole components count as this much, so that sums of squares fit 64 bits.
LARGEST = 1 << 27
#: Places of a neighbour list that are looked at in one go.
STRIDE = 8
#: Vectors searched for at once in a task.
ROWS = 8192


class Codebook:
    """The entries of one part with their neighbour lists."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        n = len(entries)
        gaps = np.stack([((entries - e) ** 2).sum(1) for e in entries])
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, 1)
        short = -n % STRIDE  # lists end with repeats of their last place, so that every stride is whole
        self.order = np.pad(self.order, ((0, 0), (0, short)), mode="edge")
        self.gaps = np.pad(self.gaps, ((0, 0), (0, short)), mode="edge")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every point the nearest entry, the first of equally near ones, and its squared distance."""
        n, k = len(points), len(self.entries)
        seen = np.zeros((n, k), bool)
        at = np.zeros(n, np.int64)
        best = np.full(n, np.iinfo(np.int64).max)
        current = np.full(n, k)
        few = np.arange(0, k, max(1, int(k**0.5)))  # the walk begins at the nearest of a few entries
        self._take(points, np.arange(n), np.broadcast_to(few, (n, len(few))), seen, current, best)
        walking = np.arange(n)
        while len(walking):
            place = at[walking]
            now = current[walking]
            near = self.gaps[now, np.minimum(place, self.gaps.shape[1] - 1)] <= 4 * best[walking]
            going = near & (place < self.order.shape[1])
            walking, now, place = walking[going], now[going], place[going]
            tried = self.order[now[:, None], place[:, None] + np.arange(STRIDE)]
            moved = self._take(points, walking, tried, seen, current, best)
            at[walking] = np.where(moved, 0, place + STRIDE)
        return current, best

    def _take(self, points: np.ndarray, rows: np.ndarray, tried: np.ndarray, seen: np.ndarray, current: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Measure the entries ``tried`` that ``rows`` have not seen; tells which rows found a better one."""
        row, column = np.nonzero(~seen[rows[:, None], tried])
        entry = tried[row, column]
        seen[rows[row], entry] = True
        far = np.full(tried.shape, np.iinfo(np.int64).max)
        far[row, column] = ((points[rows[row]] - self.entries[entry]) ** 2).sum(1)
        least = far.min(1)
        number = np.where(far == least[:, None], tried, len(self.entries)).min(1)
        better = (least < best[rows]) | ((least == best[rows]) & (number < current[rows]))
        best[rows[better]] = least[better]
        current[rows[better]] = number[better]
        return better


def whole_numbers(vectors: pa.Array, scale: int, parts: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, by row, part and place; missing last places are 0."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = np.clip(np.floor(rows * scale), -LARGEST, LARGEST).astype(np.int64)
    rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % parts)))
    return rows.reshape(len(vectors), parts, -1)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` is there, not empty, and holds finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.coalesce((F.size("embedding") > 0) & F.forall("embedding", finite), F.lit(False)))


def _first(vectors: DataFrame, entries: int) -> list[list[float]]:
    ordered = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding")
    return [r.embedding for r in ordered.limit(entries).collect()]


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> np.ndarray:
    """Codebooks as whole numbers by part, entry and place.

    They begin as the vectors with the ``entries`` smallest ``vec_id`` (of
    equal ids, the smaller vector first) and become, ``rounds`` times, the
    rounded-down means of all vectors' parts nearest to them; an entry nearest
    to none stays. ``vectors`` must be :func:`usable` and of one length. Only
    the codebooks and their sums, whose size is fixed, pass through the driver.
    """
    ship_package(vectors.sparkSession)
    start = _first(vectors, entries)
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    books = whole_numbers(pa.array(start), scale, parts).transpose(1, 0, 2).copy()
    width = books.shape[2]
    schema = ", ".join(["part int", "entry int", "n long", *(f"c{i} long" for i in range(width))])
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            lists = [Codebook(b) for b in books]
            total = np.zeros((parts, books.shape[1], width + 1), np.int64)
            for batch in batches:
                for i in range(0, batch.num_rows, ROWS):
                    rows = whole_numbers(batch.column(0).slice(i, ROWS), scale, parts)
                    for part, book in enumerate(lists):
                        nearest, _ = book.nearest(rows[:, part])
                        np.add.at(total[part], nearest, np.pad(rows[:, part], ((0, 0), (1, 0)), constant_values=1))
            part, entry = np.nonzero(total[:, :, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), *(pa.array(total[part, entry, i]) for i in range(width + 1))],
                ["part", "entry", "n", *(f"c{i}" for i in range(width))],
            )

        found = vectors.select("embedding").mapInArrow(sums, schema).groupBy("part", "entry")
        books = books.copy()
        for r in found.agg(F.sum("n"), *(F.sum(f"c{i}") for i in range(width))).collect():
            books[r[0], r[1]] = [s // r[2] for s in r[3:]]
    return books


def coded_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``(rows, codebooks)``: all columns of ``vectors`` but ``embedding``, with ``code`` and ``error`` instead.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared
    distance between the vector and its code's entries, both as whole numbers.
    Rows whose vector is null, empty or holds null or non-finite components are
    left out, and so are vectors of another length than the first ``vec_id``'s.
    A length that ``parts`` does not divide is filled up with zeros. Repeated
    rows count and are returned as often as they stand.
    """
    kept = usable(vectors)
    lengths = {len(v) for v in _first(kept, 1)}
    kept = kept.where(F.size("embedding").isin(*lengths) if lengths else F.lit(False))
    books = fit_codebooks(kept, parts, entries, rounds, scale)
    others = [f for f in vectors.schema.fields if f.name not in ("embedding", "code", "error")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [Codebook(b) for b in books]
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                rows = batch.slice(i, ROWS)
                points = whole_numbers(rows.column(0), scale, parts)
                found = [book.nearest(points[:, part]) for part, book in enumerate(lists)]
                codes = np.stack([nearest for nearest, _ in found], 1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[1:], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(sum(error for _, error in found))],
                    [*(f.name for f in others), "code", "error"],
                )

    schema = kept.select(*(f.name for f in others), F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return kept.select("embedding", *(f.name for f in others)).mapInArrow(task, schema), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_group_total(rows: DataFrame, key: str, value: str, total: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of equal ``key`` as ``total``; null keys are one group.

    Groups of at least a thousandth of all rows, of which there can be only a
    thousand, are sent to every task; the others are joined by key. ``rows``
    should be a written table, as it is read four times.
    """
    group = rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias(total), F.count("*").alias("_n"))
    large = F.broadcast(group.where(F.col("_n") * 1000 >= rows.count()).drop("_n"))
    same = F.col(key).eqNullSafe(F.col("_key"))
    others = rows.join(large, same, "left_anti").join(group.drop("_n"), same)
    return rows.join(large, same).unionByName(others).drop("_key")
