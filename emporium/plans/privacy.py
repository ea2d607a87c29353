"""Erasing customers from the whole store on request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.loaders import write_version

#: The tables that hold customer ids, and the id of their own rows.
ROW_IDS = {"customers": "customer_id", "order_lines": "order_id", "visits": "visit_id", "cart_events": "event_id", "messages": "message_id"}


def without_customers(name: str, table: DataFrame, ids: DataFrame) -> DataFrame:
    """``table`` once per row id, with the customers in ``ids`` forgotten.

    Their rows leave ``customers``. Elsewhere rows stay, so that no sales or
    visit figure changes, but belong to a guest (in ``visits`` to nobody, as for
    anonymous visits), and messages lose their text.
    """
    rows = table.dropDuplicates([ROW_IDS[name]])
    ids = ids.select(F.col(ids.columns[0]).alias("__forget")).where("__forget is not null").distinct()
    same = rows["customer_id"] == ids["__forget"]
    if name == "customers":
        return rows.join(ids, same, "left_anti")
    found = rows.join(ids, same, "left")
    forgotten = F.col("__forget").isNotNull()
    instead = {"customer_id": F.lit(None if name == "visits" else "GUEST").cast("string")}
    if name == "messages":
        instead["text"] = F.lit(None).cast("string")
    return found.select(*[F.when(forgotten, instead[c]).otherwise(F.col(c)).alias(c) if c in instead else F.col(c) for c in table.columns])


def forget_customers(spark: SparkSession, tables: dict[str, DataFrame], ids: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the next version of every table under ``root`` without the customers in ``ids``' first column.

    Forgetting the same customers again gives the same rows. Older versions
    under ``root`` and the tables read stay until their owner deletes them.
    """
    return {name: spark.read.parquet(write_version(spark, without_customers(name, table, ids), f"{root}/{name}")) for name, table in tables.items()}


def personal_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """What the tables still say about whom: ``table_name, row_id, customer_id, text``."""
    parts = [
        table.select(
            F.lit(name).alias("table_name"), F.col(ROW_IDS[name]).cast("string").alias("row_id"), "customer_id",
            (F.col("text") if name == "messages" else F.lit(None).cast("string")).alias("text"),
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


FORGET_CUSTOMERS_SQL = """
WITH f AS (SELECT customer_id AS id FROM customers WHERE city = 'Lindmoor')
SELECT 'customers' AS table_name, customer_id AS row_id, customer_id, NULL AS text
FROM customers WHERE customer_id NOT IN (SELECT id FROM f)
UNION ALL SELECT 'order_lines', order_id, CASE WHEN id IS NULL THEN customer_id ELSE 'GUEST' END, NULL
FROM (SELECT DISTINCT order_id, customer_id FROM order_lines) LEFT JOIN f ON customer_id = id
UNION ALL SELECT 'visits', CAST(visit_id AS VARCHAR), CASE WHEN id IS NULL THEN customer_id END, NULL
FROM (SELECT DISTINCT visit_id, customer_id FROM visits) LEFT JOIN f ON customer_id = id
UNION ALL SELECT 'cart_events', CAST(event_id AS VARCHAR), CASE WHEN id IS NULL THEN customer_id ELSE 'GUEST' END, NULL
FROM (SELECT DISTINCT event_id, customer_id FROM cart_events) LEFT JOIN f ON customer_id = id
UNION ALL SELECT 'messages', CAST(message_id AS VARCHAR), CASE WHEN id IS NULL THEN customer_id ELSE 'GUEST' END, CASE WHEN id IS NULL THEN text END
FROM messages LEFT JOIN f ON customer_id = id
"""
