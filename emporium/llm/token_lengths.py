"""How long the documents are in tokens, exactly, for every context limit at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.folds import ship_package
from emporium.llm.tokens import library_coder, shared_coder

#: Lengths are summed in blocks of this many, and the blocks among themselves.
BLOCK = 4096


def length_histogram(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``n_tokens``, ``n_docs``: how many rows of ``docs`` have each encoded length. A null text has length 0."""
    ship_package(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared_coder(library_coder, folder)
        for batch in batches:
            found = [np.diff(offsets) for _, _, offsets in coder(batch.column("text"))]
            if found:
                lengths, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(counts)], ["n_tokens", "n_docs"])

    return docs.select("text").mapInArrow(task, "n_tokens long, n_docs long").groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length keeps, from sums over all longer lengths.

    Per ``n_tokens``: ``n_docs`` of that length; ``docs_longer`` and
    ``tokens_longer``, the documents that exceed it and their tokens;
    ``tokens_kept`` when all documents are cut to it; and ``quantile``, the
    share of documents no longer than it. A limit between two lengths keeps
    ``docs_longer`` tokens less per step below the upper one. No documents
    give no rows.
    """
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("block_tokens"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(every).alias("all_docs"),
        F.sum("block_tokens").over(every).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        (F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_above")).alias("docs_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_above")).alias("tokens_longer"),
        "all_docs",
        "all_tokens",
    )
    return rows.select(
        "n_tokens",
        "n_docs",
        "docs_longer",
        "tokens_longer",
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer")).alias("tokens_kept"),
        (1 - F.col("docs_longer") / F.col("all_docs")).alias("quantile"),
    )
