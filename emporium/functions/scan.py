"""Running sums and clamped running balances that parallelise within a key.

A window partitioned by product puts all of one product's rows into one
task; a best seller holding a third of all rows would then run alone. These
helpers split each key's sequence into coarse ordered buckets (for example
the hour of ``ts``), scan every (key, bucket) in parallel, combine the small
per-bucket summaries with a window per key, and add each bucket's offset back
to its rows: a two-level prefix scan.

For a balance clamped at zero after every step, ``q_i = max(q_{i-1} + d_i, 0)``
from an opening value ``q_0``, let ``S_i = q_0 + d_1 + ... + d_i``. Then
``q_i = S_i - min(0, min(S_1..S_i))``, so a running sum and a running minimum
give every step exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    bucket: Column,
    out: str = "running",
) -> DataFrame:
    """Add ``out`` = inclusive running sum of ``value`` per ``keys`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key.
    """
    b = "__bucket"
    local = "__local"
    data = df.withColumn(b, bucket)
    w_local = Window.partitionBy(*_cols(keys), F.col(b)).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    data = data.withColumn(local, F.sum(value).over(w_local))
    summary = data.groupBy(*keys, b).agg(F.sum(value).alias("__total"))
    w_key = Window.partitionBy(*_cols(keys)).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, b, F.coalesce(F.sum("__total").over(w_key), F.lit(0)).alias("__offset")
    )
    return (
        data.join(summary, on=[*keys, b], how="inner")
        .withColumn(out, F.col("__offset") + F.col(local))
        .drop(b, local, "__offset")
    )


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out`` = the largest ``value`` of all rows before, per ``keys`` in ``order``; null on a key's first row.

    ``bucket`` must be non-decreasing along ``order`` within a key.
    """
    data = df.withColumn("__bucket", bucket)
    local = Window.partitionBy(*_cols(keys), F.col("__bucket")).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*_cols(keys)).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    most = data.groupBy(*keys, "__bucket").agg(F.max(value).alias("__most"))
    most = most.select(*keys, "__bucket", F.max("__most").over(before).alias("__most"))
    joined = data.withColumn(out, F.max(value).over(local)).join(most, [*keys, "__bucket"])
    return joined.withColumn(out, F.greatest(out, "__most")).drop("__bucket", "__most")


def clamped_balance(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    delta: str,
    opening: str,
    bucket: Column,
    out: str = "balance",
    before_out: str | None = None,
    openings: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = balance after each row, clamped at zero after every step.

    ``opening`` is a per-key column with the balance before the first row. It is
    taken from ``df`` or from ``openings``, which has one row per key; rows of
    keys that ``openings`` lacks are left out.
    ``before_out`` names a further column for the balance before each row.
    """
    b = "__bucket"
    data = df.withColumn(b, bucket)
    w_local = Window.partitionBy(*_cols(keys), F.col(b)).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    data = data.withColumn("__lsum", F.sum(delta).over(w_local))
    data = data.withColumn("__lmin", F.min("__lsum").over(w_local))
    if before_out:
        data = data.withColumn(before_out, F.min("__lsum").over(w_local.rowsBetween(Window.unboundedPreceding, -1)))
    sums = [F.sum(delta).alias("__total"), F.min("__lsum").alias("__bmin")]
    if openings is None:
        summary = data.groupBy(*keys, b).agg(*sums, F.first(opening).alias("__open"))
    else:
        summary = data.groupBy(*keys, b).agg(*sums).join(openings.select(*keys, F.col(opening).alias("__open")), [*keys])
    before = Window.partitionBy(*_cols(keys)).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(
        "__offset", F.col("__open") + F.coalesce(F.sum("__total").over(before), F.lit(0))
    )
    summary = summary.select(
        *keys,
        b,
        "__offset",
        F.min(F.col("__offset") + F.col("__bmin")).over(before).alias("__prior_min"),
    )
    joined = data.join(summary, on=[*keys, b], how="inner")
    running = F.col("__offset") + F.col("__lsum")
    running_min = F.least(
        F.coalesce(F.col("__prior_min"), F.col("__offset") + F.col("__lmin")),
        F.col("__offset") + F.col("__lmin"),
    )
    if before_out:
        lowest = F.least(F.lit(0), "__prior_min", F.col("__offset") + F.col(before_out))
        joined = joined.withColumn(before_out, running - F.col(delta) - lowest)
    return joined.withColumn(out, running - F.least(F.lit(0), running_min)).drop(
        b, "__lsum", "__lmin", "__offset", "__prior_min"
    )


def last_known(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str], bucket: Column,
               start: DataFrame | None = None) -> DataFrame:
    """Fill nulls of ``values`` with the last value before them per ``keys`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key. ``start`` has
    one row per key with its ``values`` before the first row; rows of keys that it
    lacks are left out.
    """
    data = df.withColumn("__bucket", bucket)
    local = Window.partitionBy(*_cols(keys), F.col("__bucket")).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    data = data.select(*[c for c in data.columns if c not in values], *[F.last(v, ignorenulls=True).over(local).alias(v) for v in values],
                       F.row_number().over(local).alias("__place"))
    ends = data.groupBy(*keys, "__bucket").agg(*[F.max_by(v, "__place").alias(f"__last_{v}") for v in values])
    before = Window.partitionBy(*_cols(keys)).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*keys, "__bucket", *[F.last(f"__last_{v}", ignorenulls=True).over(before).alias(f"__last_{v}") for v in values])
    if start is not None:
        ends = ends.join(start.select(*keys, *[F.col(v).alias(f"__start_{v}") for v in values]), [*keys])
        ends = ends.select(*keys, "__bucket", *[F.coalesce(f"__last_{v}", f"__start_{v}").alias(f"__last_{v}") for v in values])
    joined = data.join(ends, [*keys, "__bucket"])
    return joined.select(*[F.coalesce(F.col(v), F.col(f"__last_{v}")).alias(v) if v in values else F.col(v) for v in df.columns])
