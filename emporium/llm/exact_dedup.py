"""Exact duplicates of new texts against immutable snapshots of known ones.

A snapshot never changes, so each of its buckets gets a binary fuse filter: a
small table that knows almost surely whether a digest is in the bucket.
Digests of a new batch are screened by the filters; only those that pass are
joined with the snapshot's exact rows and compared byte by byte. Duplicates
within the new batch are grouped on their own.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.folds import ship_package
from emporium.llm.batches import map_batches
from emporium.llm.shingles import mix, text_slices
from emporium.session import fresh_folder

#: Digests that one filter is made for, about.
BUCKET_ROWS = 50_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class FuseFilter:
    """A static 3-wise binary fuse filter with 16-bit fingerprints (Graf and Lemire, 2022).

    Every key has one place in each of three neighbouring segments, and its
    fingerprint is the exclusive or of the three. Other keys pass with a chance
    of 2^-16.
    """

    def __init__(self, seed: int, segment: int, table: np.ndarray):
        self.seed, self.segment, self.table = seed, segment, table

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        n = max(2, len(keys))
        segment = 1 << int(np.log(n) / np.log(3.33) + 2.25)
        size = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n)))
        table = np.zeros(max(3, -(-size // segment) + 2) * segment, np.uint16)
        for seed in range(1000):
            found = cls(seed, segment, table)
            if found._fill(keys):
                return found
        raise RuntimeError("no seed makes a filter")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        with np.errstate(over="ignore"):
            h = mix(keys + np.uint64(self.seed) * np.uint64(0x9E3779B97F4A7C15))
        within = np.uint64(self.segment - 1)
        first = ((h >> np.uint64(32)) * np.uint64(len(self.table) - 2 * self.segment)) >> np.uint64(32)
        second = (first + np.uint64(self.segment)) ^ ((h >> np.uint64(18)) & within)
        third = (first + np.uint64(2 * self.segment)) ^ (h & within)
        return np.stack([first, second, third]).astype(np.int64), (mix(h) & np.uint64(0xFFFF)).astype(np.uint16)

    def _fill(self, keys: np.ndarray) -> bool:
        """Take out keys that are alone at a place until none is left, then write them in reverse."""
        places, prints = self._places(keys)
        count = np.bincount(places.ravel(), minlength=len(self.table))
        mark = np.zeros(len(self.table), np.int64)
        for row in places:
            np.bitwise_xor.at(mark, row, np.arange(len(keys)))
        rounds, left = [], len(keys)
        while left:
            alone = np.flatnonzero(count == 1)
            if not len(alone):
                return False
            taken, first = np.unique(mark[alone], return_index=True)
            rounds.append((taken, alone[first]))
            for row in places[:, taken]:
                np.subtract.at(count, row, 1)
                np.bitwise_xor.at(mark, row, taken)
            left -= len(taken)
        self.table[:] = 0
        for taken, at in reversed(rounds):
            others = self.table[places[:, taken]]  # the own place still holds 0
            self.table[at] = prints[taken] ^ others[0] ^ others[1] ^ others[2]
        return True

    def __contains__(self, key: int) -> bool:
        return bool(self.may_hold(np.array([key], np.uint64))[0])

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys)
        a, b, c = self.table[places]
        return (a ^ b ^ c) == prints


def _digests(texts: pa.Array) -> pa.Array:
    found = []
    for _, data, offsets in text_slices(texts):
        lower = _LOWER[data]
        found += [hashlib.sha256(lower[a:b]).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return pa.array(found, pa.binary())


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest``, the SHA-256 of the text with A-Z as a-z; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _digests(batch.column("text"))], ["doc_id", "digest"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), task, "doc_id long, digest binary")


def grouped(digests: DataFrame) -> DataFrame:
    """One row per digest: its largest ``doc_id`` as ``keep_id`` and its number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of 32-byte digests."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)[::4]


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def snapshot_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """A filter for each bucket of ``snapshot``'s digests: ``bucket``, ``seed``, ``segment``, ``fingerprints``."""
    ship_package(snapshot.sparkSession)

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        made = FuseFilter.build(_keys(rows.column("digest")))
        return pa.table({"bucket": [key[0].as_py()], "seed": [made.seed], "segment": [made.segment], "fingerprints": [made.table.tobytes()]}, pa.schema([("bucket", pa.int32()), ("seed", pa.int32()), ("segment", pa.int32()), ("fingerprints", pa.binary())]))

    rows = snapshot.select(_bucket(buckets).alias("bucket"), "digest")
    return rows.groupBy("bucket").applyInArrow(build, "bucket int, seed int, segment int, fingerprints binary")


def screened(batch: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The rows of ``batch`` (``digest``, ``keep_id``, ``n``) that a snapshot's filters let pass."""

    def screen(rows: pa.Table, made: pa.Table) -> pa.Table:
        rows = rows.drop_columns(["bucket"])
        if not made.num_rows or not rows.num_rows:
            return rows.slice(0, 0)
        own = made.to_pylist()[0]
        known = FuseFilter(own["seed"], own["segment"], np.frombuffer(own["fingerprints"], np.uint16))
        return rows.filter(pa.array(known.may_hold(_keys(rows.column("digest")))))

    left = batch.select(_bucket(buckets).alias("bucket"), "digest", "keep_id", "n").groupBy("bucket")
    return left.cogroup(filters.groupBy("bucket")).applyInArrow(screen, "digest binary, keep_id long, n long")


def same_bytes(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (``digest``, ``old_id``, ``new_id``) whose two texts are equal but for the case of A-Z.

    ``pairs`` grow with the documents, so they are never broadcast. Of an id
    with several texts only the one with the pair's digest counts.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.equal(_digests(batch.column("text")), batch.column("digest")))

    text = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    wanted = pairs.select("digest", F.explode(F.array("old_id", "new_id")).alias("doc_id"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted.hint("merge"), "doc_id").select("digest", "text")
    texts = map_batches(texts, own, "digest binary, text string").select("digest", text.alias("text"))
    return texts.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a = b").select("digest")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Of equal texts the largest ``doc_id`` stays. Half of the documents,
    by a hash of their ids, are taken as the known snapshot and the others as
    the new batch. Rows without a ``doc_id`` are never kept while another row
    has their text; rows that repeat a ``doc_id`` and its text are judged alike.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "exact_dedup")
    text_digests(docs).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    known = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0  # a missing id hashes too
    grouped(digests.where(known)).write.parquet(f"{folder}/snapshot")
    snapshot = spark.read.parquet(f"{folder}/snapshot")
    batch = grouped(digests.where(~known))
    buckets = max(1, snapshot.count() // BUCKET_ROWS)

    passed = screened(batch, snapshot_filters(snapshot, buckets), buckets)
    old = snapshot.select("digest", F.col("keep_id").alias("old_id"), F.col("n").alias("old_n"))
    passed.select("digest", F.col("keep_id").alias("new_id"), F.col("n").alias("new_n")).join(old, "digest").write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    # A group without any doc_id has no text to fetch by id; its digest decides.
    equal = same_bytes(met.where("old_id is not null and new_id is not null"), docs).union(met.where("old_id is null or new_id is null").select("digest"))
    both = met.join(equal, "digest").select("digest", F.greatest("old_id", "new_id").alias("keep"), (F.col("old_n") + F.col("new_n")).alias("size"))

    alone = digests.groupBy("digest", known.alias("known")).agg(F.max("doc_id").alias("own_id"), F.count("*").alias("own_n"))
    groups = alone.join(both, "digest", "left").select("digest", "known", F.coalesce("keep", "own_id").alias("keep_id"), F.coalesce("size", "own_n").alias("group_size"))
    return (
        digests.withColumn("known", known)
        .join(groups, ["digest", "known"])
        .select("doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
    )
