"""Reading whole groups of rows from sorted Arrow batches inside a task."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of one key at a time, from batches whose equal keys stand together; holds one group at most."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start+length-1`` of every pair, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def map_batches(rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow(task, schema)`` whose Python workers give free memory back after every partition.

    Workers live on from task to task and would otherwise hold what their
    largest partition once took, beside the memory of the executor itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return rows.mapInArrow(run, schema)


def rows_where(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all their columns, for whose ``text`` ``keep`` is true."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):  # few enough that texts and their copies take little memory
                rows = batch.slice(i, 1000)
                yield rows.filter(pa.array(keep(rows.column("text")), pa.bool_()))

    return map_batches(docs, task, docs.schema)


def sample_of(rows: DataFrame, n: int) -> DataFrame:
    """``n`` rows by a hash of their ``doc_id``, the same in every run; small enough to broadcast."""
    return F.broadcast(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n))


def release_memory() -> None:
    """Give memory that is free again back to the system.

    Arrow and the C library keep it for later use otherwise, and a session's
    own process would hold what fitting a model once took until it ends.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None  # only glibc has it
    if trim:
        trim(0)
