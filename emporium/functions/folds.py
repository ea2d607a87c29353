"""Order-dependent folds per key that no algebra can split.

Some rules depend on every earlier step of the same key (a price rounded at
each step, a sale that blocks later starts). Those run as a streaming fold:
rows are hash-partitioned by key and sorted within partitions, and a pandas
function walks each partition's Arrow batches carrying only the current
key's state, so memory stays bounded however many rows a key has.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.functions.scan import running_sum

_SHIPPED = "spark.emporium.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session.

    Executors that run pandas functions import the module defining them. The
    package is zipped in memory, written to the shared work folder (see
    :func:`emporium.session.work_root`) and added with ``addPyFile``, so
    every executor fetches the same archive.
    """
    if spark.conf.get(_SHIPPED, "false") == "true":
        return
    from emporium.session import work_root

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{work_root(spark)}/pyfiles/{uuid.uuid4().hex}/emporium.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED, "true")


def fold_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    step: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``step`` over each partition's rows, sorted by ``key`` then ``order``."""
    ship_package(df.sparkSession)
    return df.repartition(key).sortWithinPartitions(key, *order).mapInPandas(step, schema)


def fold_in_parts(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    opening: str,
    out: str,
    walk: Callable[[pd.DataFrame, int], np.ndarray],
    part_rows: int,
    bucket: Column,
) -> DataFrame:
    """``key``, ``order`` and ``out``: the whole number that ``walk`` reaches after each row.

    ``walk`` takes consecutive rows of one key and the number before them;
    ``opening`` is the one before a key's first row. A key of more than
    ``part_rows`` rows is cut into parts that are walked side by side, each from
    a guessed number. A part whose guess proves wrong, because the part before
    ends otherwise, is walked again until none is left. Steps that round or hold
    a least value soon forget where they began, so few rounds are needed; at
    worst there is one for every part of the longest key.

    ``order`` must be unique within a key, and ``bucket`` non-decreasing along it.
    """
    spark = df.sparkSession
    ship_package(spark)
    from emporium.session import fresh_folder

    folder = fresh_folder(spark, "fold")
    placed = running_sum(df.withColumn("__one", F.lit(1)), [key], [F.col(c) for c in order], "__one", bucket, "__place")
    placed = placed.withColumn("__part", F.floor((F.col("__place") - 1) / part_rows).cast("int")).drop("__one")
    placed.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    schema = StructType([rows.schema[c] for c in (key, *order, "__part", "__place")]).add(out, "long")

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, value = None, 0
        for batch in batches:
            found = []
            for at, part in batch.groupby([key, "__part"], sort=False):
                if at != last:
                    last, value = at, int(part[opening].iloc[0])
                reached = walk(part, value)
                value = int(reached[-1])
                found.append(reached)
            if found:
                yield batch[[key, *order, "__part", "__place"]].assign(**{out: np.concatenate(found)})

    todo, done, turn = rows, None, 0
    begun = rows.groupBy(key, "__part").agg(F.first(opening).alias("__begun"))
    while True:
        walked = todo.repartition(key, "__part").sortWithinPartitions(key, "__part", "__place").mapInPandas(step, schema)
        walked.write.parquet(f"{folder}/walked-{turn}")
        walked = spark.read.parquet(f"{folder}/walked-{turn}")
        done = walked if done is None else done.join(walked.select(key, "__part").distinct(), [key, "__part"], "left_anti").unionByName(walked)
        ends = done.groupBy(key, "__part").agg(F.max_by(out, "__place").alias("__end"))
        wrong = (
            ends.select(key, (F.col("__part") + 1).alias("__part"), F.col("__end").alias("__right"))
            .join(begun, [key, "__part"])
            .where(F.col("__right") != F.col("__begun"))
        )
        wrong.write.parquet(f"{folder}/wrong-{turn}")
        wrong = spark.read.parquet(f"{folder}/wrong-{turn}")
        if wrong.isEmpty():
            return done.select(key, *order, out)
        right = wrong.select(key, "__part", "__right")
        begun = begun.join(right, [key, "__part"], "left").select(key, "__part", F.coalesce("__right", "__begun").alias("__begun"))
        todo = rows.join(right, [key, "__part"]).withColumn(opening, F.col("__right")).drop("__right")
        turn += 1
