"""Token ids in ORC files, sorted by document, that can be read in parts.

ORC stores integer columns in runs, keeps the least and greatest value of
every stripe and row group, and a Bloom filter on ``doc_id``; a reader of few
documents skips the rest of a file, and tasks share a file stripe by stripe.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.folds import ship_package
from emporium.llm.tokens import library_coder, shared_coder

END_ID = 0


def write_token_files(docs: DataFrame, path: str, folder: str | None = None) -> None:
    """Write every row's ids, closed by id 0, to new ORC files under ``path`` in ascending ``doc_id`` order.

    Columns: ``part`` (number of the file in order), ``doc_id``, ``before``
    (ids of the rows before it in its file), ``n_tokens`` and ``ids``. A null
    text counts as empty; rows without ``doc_id`` come first and rows may repeat.
    """
    ship_package(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared_coder(library_coder, folder)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, ids, offsets in coder(batch.column("text")):
                ids = np.insert(ids, offsets[1:], END_ID).view(np.int32)
                offsets = offsets + np.arange(len(offsets))
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, part, np.int32)), batch.column("doc_id").slice(row, n), pa.array(before + offsets[:-1]), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))],
                    ["part", "doc_id", "before", "n_tokens", "ids"],
                )
                before += len(ids)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(task, "part int, doc_id long, before long, n_tokens long, ids array<int>")
    encoded.write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01").option("compression", "snappy").orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The files' rows, or those of ``doc_ids`` only, which skips stripes that can't hold them."""
    rows = spark.read.schema("part int, doc_id long, before long, n_tokens long, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every stored row.

    ``start`` counts the ids of all rows before it, over all files;
    ``ids_crc32`` is that of the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    stored = read_token_files(spark, path)
    files = stored.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            at = ids.offsets.to_numpy()
            raw = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B")
            crc = pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("doc_id"), batch.column("before"), pa.array(np.diff(at).astype(np.int64)), crc], ["part", "doc_id", "before", "n_tokens", "ids_crc32"])

    rows = stored.mapInArrow(task, "part int, doc_id long, before long, n_tokens long, ids_crc32 long")
    return rows.join(files, "part").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
