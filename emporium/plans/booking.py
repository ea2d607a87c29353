"""Booking jobs that write their effects back to the store's tables.

A store folder holds the snapshot tables ``products`` and ``customers``
(versioned, see :mod:`emporium.sources.loaders`) and the append-only
``order_lines`` table. Each job runs under a name that the caller gives, once
per batch of carts or requests, and takes these steps:

* work out what is booked and what is refused from the current versions, and
  store both under ``bookings/<name>``;
* append the booked lines to ``order_lines`` (ids already stored are skipped);
* write the next ``products`` version with stock moved by the booked units;
* write the next ``customers`` version where the job changes customers.

A run that stopped anywhere is finished by running it again under its name:
stored results are read back, and a table that already holds the booking is left
alone. One booking at a time may write to a store.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.money import MONEY_TYPE
from emporium.operators import carts, orders, replay
from emporium.operators import customers as crm
from emporium.sources.loaders import holds_change, ingest_order_lines, read_latest, upsert_by_key, write_version


@dataclass
class Store:
    root: str

    @property
    def products(self) -> str:
        return f"{self.root}/products"

    @property
    def customers(self) -> str:
        return f"{self.root}/customers"

    @property
    def order_lines(self) -> str:
        return f"{self.root}/order_lines"


def _recorded(spark: SparkSession, store: Store, booking: str, part: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """One part of a booking's outcome, worked out by the first run and read back by later ones."""
    path = f"{store.root}/bookings/{booking}/{part}"
    found = read_latest(spark, path)
    return spark.read.parquet(write_version(spark, rows(), path)) if found is None else found


def _raw_products(spark: SparkSession, store: Store) -> DataFrame:
    products = read_latest(spark, store.products)
    if products is None:
        raise FileNotFoundError(f"no products table under {store.root}")
    return products


def move_stock(spark: SparkSession, store: Store, booking: str, units: DataFrame, sign: int) -> None:
    """Next products version: stock plus ``sign`` times booked units per product, unless one holds ``booking``."""
    if holds_change(spark, store.products, booking):
        return
    products = _raw_products(spark, store)
    per = units.groupBy("product_id").agg(F.sum("quantity").alias("__moved"))
    moved = products.join(per, products.id == per.product_id, "left").select(
        *[
            (F.col("quantity") + F.lit(sign) * F.coalesce(F.col("__moved"), F.lit(0))).cast("int").alias("quantity")
            if c == "quantity" else F.col(c)
            for c in products.columns
        ]
    )
    write_version(spark, moved, store.products, booking)


def credit_customers(spark: SparkSession, store: Store, booking: str, lines: DataFrame) -> None:
    """Next customers version, if the store has customers: totals with the booked ``lines``, unless one holds ``booking``."""
    customers = read_latest(spark, store.customers)
    if customers is None or holds_change(spark, store.customers, booking):
        return
    per = _recorded(spark, store, booking, "buyers", lambda: crm.sales_by_customer(lines))
    touched = customers.join(per.select("customer_id"), "customer_id", "left_semi")
    upsert_by_key(spark, crm.apply_sales(touched, per), store.customers, "customer_id", booking)


def commit_checkouts(spark: SparkSession, store: Store, booking: str, cart_events: DataFrame) -> dict[str, DataFrame]:
    """Book checked-out carts: lines, lower stock, customer totals, and the carts that got nothing."""
    products = _raw_products(spark, store)
    booked = _recorded(spark, store, booking, "booked", lambda: carts.book_checkouts(cart_events, products))
    failed = _recorded(spark, store, booking, "failed", lambda: carts.failed_checkouts(cart_events, booked))
    lines = _recorded(spark, store, booking, "lines", lambda: carts.order_lines_from_checkouts(booked, products))
    ingest_order_lines(spark, lines, store.order_lines)
    move_stock(spark, store, booking, booked, -1)
    credit_customers(spark, store, booking, lines)
    return {"booked": booked, "failed": failed}


def store_rows(spark: SparkSession, store: Store) -> DataFrame:
    """The newest versions of the three tables a booking changes, as one list of rows to compare or audit.

    ``quantity`` and ``amount`` are a line's units and total, a product's stock
    and list price, or a customer's orders and spending.
    """
    lines = spark.read.parquet(store.order_lines)
    parts = [
        ("order_lines", lines, "order_id", "quantity", "total", F.col("ts"), False),
        ("products", _raw_products(spark, store), "id", "quantity", "selling_price", F.lit(None), False),
        ("customers", read_latest(spark, store.customers), "customer_id", "total_orders", "total_spent", F.col("last_order_ts"), True),
    ]
    rows = [
        table.select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_id"), F.col(quantity).cast("int").alias("quantity"),
            F.col(amount).cast(MONEY_TYPE).alias("amount"), ts.cast("timestamp").alias("ts"),
            (F.col("segment") if person else F.lit(None).cast("string")).alias("segment"),
            (F.col("loyalty_points") if person else F.lit(None)).cast("int").alias("loyalty_points"),
        )
        for name, table, key, quantity, amount, ts, person in parts
    ]
    return reduce(DataFrame.unionByName, rows)


STORE_AFTER_CHECKOUTS_SQL = f"""
WITH b AS ({carts.BOOK_CHECKOUTS_SQL}),
moved AS (SELECT product_id AS id, SUM(quantity) AS units FROM b GROUP BY 1),
a AS (SELECT customer_id, COUNT(*) AS n, SUM(total) AS s, MAX(ts) AS t FROM b GROUP BY 1),
c AS (SELECT c.*, a.n, a.t, CAST(total_orders + COALESCE(a.n, 0) AS INTEGER) AS orders,
             CAST(CAST(total_spent AS DECIMAL(18,2)) + COALESCE(a.s, 0) AS DECIMAL(18,2)) AS spent
      FROM customers c LEFT JOIN a USING (customer_id))
SELECT 'order_lines' AS table_name, order_id AS row_id, quantity, CAST(total AS DECIMAL(18,2)) AS amount, ts,
       NULL AS segment, NULL AS loyalty_points FROM (SELECT DISTINCT * FROM order_lines)
UNION ALL SELECT 'order_lines', CAST(cart_id AS VARCHAR) || '-' || product_id, quantity, total, ts, NULL, NULL FROM b
UNION ALL SELECT 'products', id, CAST(quantity - COALESCE(units, 0) AS INTEGER), CAST(selling_price AS DECIMAL(18,2)), NULL, NULL, NULL
          FROM products LEFT JOIN moved USING (id)
UNION ALL SELECT 'customers', customer_id, orders, spent, CASE WHEN n > 0 THEN greatest(t, last_order_ts) ELSE last_order_ts END,
                 CASE WHEN n IS NULL THEN segment WHEN spent >= 75000 OR orders >= 15 THEN 'VIP' WHEN orders >= 3 THEN 'Regular' ELSE 'New' END,
                 CASE WHEN n > 0 THEN CAST(floor(spent / 100) AS INTEGER) ELSE loyalty_points END
          FROM c
"""


def commit_sales(spark: SparkSession, store: Store, booking: str, requests: DataFrame) -> dict[str, DataFrame]:
    """Book purchase requests: lines, lower stock, and the requests that got nothing."""
    products = _raw_products(spark, store)
    booked = _recorded(spark, store, booking, "booked", lambda: carts.book_sales(requests, products))
    refused = _recorded(
        spark, store, booking, "refused", lambda: requests.join(booked.select("request_id"), "request_id", "left_anti")
    )
    lines = _recorded(spark, store, booking, "lines", lambda: _sales_lines(booked, products))
    ingest_order_lines(spark, lines, store.order_lines)
    move_stock(spark, store, booking, booked, -1)
    return {"booked": booked, "refused": refused}


def _sales_lines(booked: DataFrame, products: DataFrame) -> DataFrame:
    """Booked requests as lines of the order-line table."""
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category",
                            F.col("cost_price").cast(MONEY_TYPE).alias("unit_cost"))
    return booked.join(names, "product_id", "left").select(
        F.col("request_id").alias("order_id"), "product_id", "product_name", "category", "quantity", "unit_price",
        "unit_cost", "total", "profit", F.lit(False).alias("is_return"), F.lit(False).alias("manual"), "ts",
        "customer_id", F.lit(None).cast("timestamp").alias("delivery_date"),
        F.col("request_id").alias("confirmation_no"), F.lit(None).cast("string").alias("payment_method"),
    )


def commit_returns(
    spark: SparkSession, store: Store, booking: str, return_requests: DataFrame, order_lines: DataFrame
) -> dict[str, DataFrame]:
    """Book returns: reversal lines, restored stock, and the rejected requests; customer totals stay."""
    booked = _recorded(spark, store, booking, "booked", lambda: orders.book_returns(return_requests, order_lines))
    rejected = _recorded(spark, store, booking, "rejected", lambda: orders.rejected_returns(return_requests, order_lines))
    ingest_order_lines(spark, booked.drop("sale_order_id"), store.order_lines)
    move_stock(spark, store, booking, booked, +1)
    return {"booked": booked, "rejected": rejected}


def commit_replay(spark: SparkSession, store: Store, booking: str, steps: DataFrame, **tables: DataFrame) -> DataFrame:
    """Replay the whole period: lines and returns, the catalogue it leaves, and customer totals.

    ``steps`` and ``tables`` are those of :func:`emporium.operators.replay.replayed`.
    Returns one row per product, see :func:`emporium.operators.replay.store_outcome`.
    """
    products = _recorded(spark, store, booking, "opening", lambda: _raw_products(spark, store))
    events = _recorded(spark, store, booking, "events", lambda: replay.replayed(products, steps, **tables))
    last = _recorded(spark, store, booking, "last", lambda: replay.last_states(events))
    booked = _recorded(spark, store, booking, "booked", lambda: replay.bookings(events))
    lines = _recorded(spark, store, booking, "lines", lambda: replay.booked_lines(booked, products))
    ingest_order_lines(spark, lines, store.order_lines)
    if not holds_change(spark, store.products, booking):
        write_version(spark, replay.catalogue_after(products, tables["product_edits"], last), store.products, booking)
    credit_customers(spark, store, booking, lines)
    return replay.store_outcome(products, last, booked)
