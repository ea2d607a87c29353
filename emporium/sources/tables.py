"""Reading the store's tables from Parquet.

``read_table`` reads a delivered table and conforms it to its schema by
column name: missing columns become typed nulls, extra columns are dropped,
types are cast. Only the columns a job selects are read, because Parquet
scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.schemas import RAW, typed_schema


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns by name, casting each to its type.

    Money cast from DOUBLE to DECIMAL rounds half-up to cents.
    """
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A delivered table under its raw schema (money as DOUBLE)."""
    return conform(spark.read.parquet(table_path(base, table)), RAW[table])


def read_typed(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A delivered table under its stored schema (money as decimals)."""
    return conform(spark.read.parquet(table_path(base, table)), typed_schema(table))


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Order lines reduced to one row per ``order_id``.

    The feed replays some lines; copies are identical, so any copy will do.
    Only ``columns`` (plus the key) are kept before the shuffle, and the
    de-duplication aggregates map-side first, so a line copied many times
    collapses before it is sent anywhere.
    """
    keep = ["order_id"] + [c for c in columns if c != "order_id"]
    return lines.select(*keep).dropDuplicates(["order_id"])


def distinct_by(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Rows reduced to one per ``key`` for feeds whose copies are identical."""
    keep = [key] + [c for c in columns if c != key]
    return df.select(*keep).dropDuplicates([key])


def lines_of(order_lines: DataFrame, *columns: str, deduplicated: bool = False) -> DataFrame:
    """``distinct_lines`` unless the caller already reduced the feed to one row per id.

    Jobs that feed several reports de-duplicate once and pass
    ``deduplicated=True``, so the fact table is shuffled once, not per report.
    """
    if deduplicated:
        return order_lines.select("order_id", *[c for c in columns if c != "order_id"])
    return distinct_lines(order_lines, *columns)
