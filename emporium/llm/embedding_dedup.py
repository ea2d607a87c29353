"""Near-duplicate vectors by cosine, compared within the cells of a spherical k-means.

Every vector has a home cell, the centre it is most similar to. It also visits
each earlier cell whose border is near. Two unit vectors of cosine ``c`` are
``sqrt(2 - 2c)`` apart, so no link is lost when ``border`` is 1. In many
dimensions hardly any of that distance points across one given border, and a
quarter of it finds nearly all links with far fewer visits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.folds import ship_package
from emporium.llm.batches import sorted_groups
from emporium.llm.components import connected_components, roots_of_pairs
from emporium.session import fresh_folder

#: The centres are fitted on at most this many vectors.
SAMPLE = 20_000
#: Vectors aimed at per cell; the number of cells stays under a twentieth of the sample.
CELL_ROWS = 1500
#: Vectors of one cell that a task compares with as many others.
BLOCK_ROWS = 4096
#: Share of the largest distance between linked vectors within which a border counts as near.
BORDER = 0.25


def spherical_centres(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """``k`` unit centres of unit ``vectors``, each the direction of the mean of those most similar to it."""
    centres = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def _matrix(column: pa.ListArray | pa.ChunkedArray, n: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1)


def _visits(centres: np.ndarray, cosine: float, border: float):
    """Each vector's home cell and the earlier cells that it visits."""
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = border * np.sqrt(2 - 2 * cosine) + 1e-9

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = _matrix(batch.column("unit"), batch.num_rows) @ centres.T
            home = near.argmax(1)
            gap = near[np.arange(len(near)), home][:, None] - near
            row, cell = np.nonzero((gap <= reach * apart[home]) & (np.arange(len(centres)) <= home[:, None]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.astype(np.int32)), pa.array(cell == home[row]), *(batch.column(c).take(pa.array(row)) for c in ("vec_id", "n", "unit"))], ["cell", "home", "vec_id", "n", "unit"]
            )

    return task


def _compare(cosine: float):
    """Links within one cell and pair of blocks: per vector the links' weight and its root."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["cell", "i", "j"]):
            n = group.num_rows
            unit, home, block = _matrix(group.column("unit"), n), group.column("home").to_numpy(), group.column("block").to_numpy()
            i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
            ids, weight = group.column("vec_id").to_numpy(), group.column("n").to_numpy()
            left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
            root, links = np.arange(n), np.zeros(n, np.int64)
            for at in range(0, len(left), 512):
                rows = left[at : at + 512]
                a, b = np.nonzero(unit[rows] @ unit[right].T >= cosine)
                a, b = rows[a], right[b]
                met = (home[a] | home[b]) & ((a < b) | (i != j))
                a, b = a[met], b[met]
                np.add.at(links, a, weight[b])
                np.add.at(links, b, weight[a])
                root = roots_of_pairs(n, np.concatenate([a, np.arange(n)]), np.concatenate([b, root]))
            found = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[root[found]]), pa.array(links[found])], ["vec_id", "root", "links"])

    return task


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, border: float = BORDER) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id``, ``embedding``.

    Vectors are linked at a cosine of at least ``cosine`` in double precision.
    Null, zero or empty vectors and those with null or non-finite components
    link with nothing, nor do vectors of different lengths. ``component_id`` is
    the smallest ``vec_id`` reachable, whose vector is the one kept. Equal
    vectors are compared once. Rows without ``vec_id`` have no component.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = fresh_folder(spark, "embedding_dedup")
    values = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda a, x: a + x * x))
    sound = F.col("vec_id").isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (norm > 0)
    rows = vectors.select("vec_id", F.when(sound, F.transform(values, lambda x: x / norm)).alias("unit"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "unit")
    rows.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    links = None
    for size, count in classes.groupBy(F.size("unit")).count().collect():  # the few lengths that vectors have
        alike = classes.where(F.size("unit") == size)
        sample = alike.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, count))) < SAMPLE).select("unit").limit(SAMPLE).toArrow()
        units = _matrix(sample.column("unit"), sample.num_rows)
        centres = spherical_centres(units, max(1, min(count // CELL_ROWS, len(units) // 20)))
        placed = alike.select("vec_id", "n", "unit").mapInArrow(_visits(centres, cosine, border), "cell int, home boolean, vec_id long, n long, unit array<double>")
        sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
        dealt = (
            placed.join(F.broadcast(sizes), "cell")  # a row per cell
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("cell", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "home", "vec_id", "n", "unit")
        )
        found = dealt.repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j", "vec_id").mapInArrow(_compare(cosine), "vec_id long, root long, links long")
        links = found if links is None else links.union(found)
    if links is None:
        return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    parts = connected_components(links.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    labels = classes.join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left").join(parts, "vec_id", "left")
    labels = labels.select("unit", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return rows.join(labels, "unit", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )
