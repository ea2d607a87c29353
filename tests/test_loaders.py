"""First loads, idempotent appends and the partitioned daily close."""

from __future__ import annotations

import os
import re
from decimal import Decimal

import pytest
from rows import at, frame, line, product
from emporium.plans import queries as Q
from emporium.sources.loaders import (
    LoadError,
    ingest_order_lines,
    load_catalog,
    load_customers,
    new_order_lines,
)


def test_ingest_skips_stored_ids_and_fills_defaults(spark, scratch):
    table = os.path.join(scratch, "order_lines")
    first = frame(spark, "order_lines", [line("a", customer_id=None, confirmation_no=None), line("a", customer_id=None,
                                         confirmation_no=None), line("b")])
    out = {r.order_id: r for r in ingest_order_lines(spark, first, table).collect()}
    assert set(out) == {"a", "b"} and out["a"].customer_id == "GUEST" and out["a"].confirmation_no == "a"
    again = frame(spark, "order_lines", [line("b"), line("c", ts=at(days=3))])
    assert sorted(r.order_id for r in ingest_order_lines(spark, again, table).collect()) == ["a", "b", "c"]
    assert ingest_order_lines(spark, again, table).count() == 3  # a replay adds nothing


def test_ingest_reads_only_the_delivered_dates(spark, scratch):
    table = os.path.join(scratch, "order_lines")
    stored = ingest_order_lines(spark, frame(spark, "order_lines", [line("a"), line("b", ts=at(days=3))]), table)
    fresh = new_order_lines(frame(spark, "order_lines", [line("c", ts=at(days=3))]), stored)
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    day = str(at(days=3).date())
    assert re.search(r"PartitionFilters: \[[^\]]*order_date[^\]]*" + day, plan), plan


def test_ingest_fails_on_conflicting_copies(spark, scratch):
    table = os.path.join(scratch, "order_lines")
    bad = frame(spark, "order_lines", [line("a", quantity=1), line("a", quantity=2)])
    with pytest.raises(LoadError):
        ingest_order_lines(spark, bad, table)
    assert not os.path.exists(table)


def test_first_load_only_into_an_empty_table(spark, scratch):
    target = os.path.join(scratch, "products")
    rows = frame(spark, "products", [product("A", discount=12.345, rating=4.25), product("B")])
    loaded = {r.id: r for r in load_catalog(spark, rows, target).collect()}
    assert str(loaded["A"].discount) == "12.35" and str(loaded["A"].rating) == "4.3"
    assert load_catalog(spark, frame(spark, "products", [product("C")]), target).count() == 0
    with pytest.raises(LoadError):
        load_catalog(spark, frame(spark, "products", [product("A"), product("A")]), os.path.join(scratch, "p2"))
    with pytest.raises(LoadError):
        load_customers(spark, frame(spark, "customers", [dict(customer_id=None, segment="New", total_orders=0,
                                                             total_spent=0.0, loyalty_points=0, joined_date=at())]),
                       os.path.join(scratch, "c"))
    with pytest.raises(LoadError):
        load_catalog(spark, frame(spark, "products", [product("A")]).drop("rating"), os.path.join(scratch, "p3"))


def test_table_scan_conforms_columns_by_name(spark, scratch):
    # Columns in another order and of other types, one missing and one too many.
    made = spark.sql("""select true as trending, 'P1' as id, 12.345D as cost_price, '7' as quantity, 19.995D as selling_price, 'x' as unknown, 4.25D as rating,
                        'Tools' as Category union all select null, 'P2', null, null, 0.1D + 0.2D, null, null, null""")
    made.write.parquet(f"{scratch}/products.parquet")
    rows = {r.id: r for r in Q.table_scan(spark, scratch, "products").collect()}
    assert rows["P1"].asDict() == dict(id="P1", name=None, brand=None, category="Tools", cost_price=Decimal("12.35"), selling_price=Decimal("20.00"), discount=None,
                                       quantity=7, rating=Decimal("4.3"), image=None, flash_sale=None, trending=True)
    assert rows["P2"].selling_price == Decimal("0.30") and rows["P2"].quantity is None


def test_conflicting_copies_of_a_stored_line_are_skipped(spark, scratch):
    table = os.path.join(scratch, "order_lines")
    ingest_order_lines(spark, frame(spark, "order_lines", [line("a")]), table)
    again = frame(spark, "order_lines", [line("a", quantity=1), line("a", quantity=2), line("b")])
    assert sorted((r.order_id, r.quantity) for r in ingest_order_lines(spark, again, table).collect()) == [("a", 1), ("b", 1)]


def test_ingest_keeps_no_cached_copy_of_the_delivery(spark, scratch, monkeypatch):
    feed = frame(spark, "order_lines", [line("a"), line("a"), line("b")])
    cached = []
    monkeypatch.setattr(type(feed), "persist", lambda df, *level: cached.append(df) or df)
    assert ingest_order_lines(spark, feed, os.path.join(scratch, "lines")).count() == 2
    assert not cached
