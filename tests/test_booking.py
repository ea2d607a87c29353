"""Booking jobs write lines, stock and customer totals back to a store folder."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from rows import at, frame, line, product

from emporium.plans import booking
from emporium.plans.booking import Store, commit_checkouts, commit_returns, commit_sales
from emporium.sources.loaders import load_catalog, load_customers, read_latest


def _store(spark, scratch):
    store = Store(os.path.join(scratch, "store"))
    load_catalog(spark, frame(spark, "products", [product("A", quantity=12), product("B", quantity=3)]), store.products)
    load_customers(spark, frame(spark, "customers", [dict(customer_id="C1", segment="New", total_orders=0,
                                                          total_spent=0.0, loyalty_points=0, joined_date=at())]),
                   store.customers)
    return store


def test_checkouts_update_every_table(spark, scratch):
    store = _store(spark, scratch)
    ev = frame(spark, "cart_events", [
        dict(event_id=1, cart_id=1, customer_id="C1", action="add", product_id="A", quantity=5, ts=at(1)),
        dict(event_id=2, cart_id=1, customer_id="C1", action="checkout", ts=at(2), payment_method="UPI", eta_minutes=30),
        dict(event_id=3, cart_id=2, customer_id="C1", action="checkout", ts=at(3), payment_method="UPI", eta_minutes=30),
    ])
    out = commit_checkouts(spark, store, "first", ev)
    assert out["booked"].count() == 1 and [r.cart_id for r in out["failed"].collect()] == [2]
    stock = {r.id: r.quantity for r in read_latest(spark, store.products).collect()}
    assert stock == {"A": 7, "B": 3}
    (c,) = read_latest(spark, store.customers).collect()
    assert c.total_orders == 1 and c.total_spent == Decimal("475.00")
    commit_checkouts(spark, store, "first", ev)  # a rerun changes no table
    assert spark.read.parquet(store.order_lines).count() == 1
    assert {r.id: r.quantity for r in read_latest(spark, store.products).collect()} == {"A": 7, "B": 3}
    assert read_latest(spark, store.customers).first().total_spent == Decimal("475.00")


@pytest.mark.parametrize("stopped_at", ["ingest_order_lines", "move_stock", "upsert_by_key"])
def test_a_stopped_booking_is_finished_by_a_second_run(spark, scratch, monkeypatch, stopped_at):
    store = _store(spark, scratch)
    ev = frame(spark, "cart_events", [
        dict(event_id=1, cart_id=1, customer_id="C1", action="add", product_id="A", quantity=5, ts=at(1)),
        dict(event_id=2, cart_id=1, customer_id="C1", action="checkout", ts=at(2), payment_method="UPI", eta_minutes=30),
    ])

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as broken, pytest.raises(InterruptedError):
        broken.setattr(booking, stopped_at, stop)
        commit_checkouts(spark, store, "first", ev)
    commit_checkouts(spark, store, "first", ev)
    assert spark.read.parquet(store.order_lines).count() == 1
    assert {r.id: r.quantity for r in read_latest(spark, store.products).collect()} == {"A": 7, "B": 3}
    assert read_latest(spark, store.customers).first().total_orders == 1


def test_sales_and_returns_move_stock(spark, scratch):
    store = _store(spark, scratch)
    reqs = spark.createDataFrame([("r1", "B", "C1", 5, at(1)), ("r2", "X", None, 1, at(2))],
                                 "request_id string, product_id string, customer_id string, quantity int, ts timestamp")
    out = commit_sales(spark, store, "sales", reqs)
    assert [(r.request_id, r.quantity) for r in out["booked"].collect()] == [("r1", 3)]
    sold = frame(spark, "order_lines", [line("s1", product_id="A", quantity=2)])
    ret = frame(spark, "return_requests", [dict(request_id=1, order_id="s1", ts=at(5))])
    commit_returns(spark, store, "returns", ret, sold)
    stock = {r.id: r.quantity for r in read_latest(spark, store.products).collect()}
    assert stock == {"A": 14, "B": 0}
    assert spark.read.parquet(store.order_lines).count() == 2


def test_registered_booking_equals_the_operator(spark, data_dir):
    import oracle

    from emporium.operators import carts
    from emporium.plans import queries as Q
    from emporium.sources.tables import read_table

    folder = os.path.join(data_dir, "sf0.001")
    committed = Q.book_checkouts(spark, folder)
    plain = carts.book_checkouts(read_table(spark, folder, "cart_events"), read_table(spark, folder, "products"))
    assert oracle.rows_of_spark(committed) == oracle.rows_of_spark(plain.select(*committed.columns))
