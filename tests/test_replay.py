"""The replayed store against one event after the other. Every row is made up for the tests."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import pytest
from rows import at, frame, line, product
from test_price_history import decimal, nudged

from emporium.operators import carts, replay
from emporium.operators.price_history import price_steps
from emporium.plans.booking import Store, commit_replay
from emporium.sources.loaders import load_catalog, load_customers, read_latest


def cut(price: Decimal, percent) -> Decimal:
    return decimal(price * (100 - Decimal(str(percent))) / 100) if percent and percent > 0 else price


def step_by_step(item: dict, tables: dict, held: list) -> tuple:
    """The product's outcome: stock, price, units sold and returned, revenue, profit."""
    pid = item["id"]
    stock, price, cost, off = max(item["quantity"], 0), decimal(item["selling_price"]), decimal(item["cost_price"]), item["discount"]
    mine = lambda name: [r for r in tables[name] if r["product_id"] == pid]
    events = [(r["ts"], 0, r["edit_id"], r) for r in mine("product_edits")]
    events += [(ts, 1, cart, quantity) for cart, p, quantity, ts in held if p == pid]
    events += [(r["ts"], 2, r["order_id"], r) for r in {r["order_id"]: r for r in mine("order_lines")}.values() if not r["is_return"] and not r["manual"]]
    sold_here = {r["order_id"] for r in mine("order_lines")}
    events += [(r["ts"], 3, r["request_id"], r) for r in tables["return_requests"] if r["order_id"] in sold_here]
    events += [(r["ts"], 4, r["restock_id"], r) for r in mine("restocks")] + [(r["ts"], 5, r["nudge_id"], r) for r in mine("price_nudges")]
    booked, sold, returned, revenue, profit = {}, 0, 0, Decimal(0), Decimal(0)
    for _, kind, key, event in sorted(events, key=lambda e: (e[0], e[1], str(e[2]).zfill(9))):
        if kind == 0:
            stock = stock if event["quantity"] is None else max(event["quantity"], 0)
            price = price if event["selling_price"] is None else decimal(event["selling_price"])
            cost = cost if event["cost_price"] is None else decimal(event["cost_price"])
            off = off if event["discount"] is None else event["discount"]
        elif kind in (1, 2):
            units = min(event if kind == 1 else event["quantity"], stock)
            if units > 0:
                each = cut(price, off)
                if kind == 1:
                    each = cut(each, 15 if units >= 20 else 10 if units >= 10 else 5 if units >= 5 else 0)
                booked[key] = (units, each * units, (each - cost) * units)
                stock, sold, revenue, profit = stock - units, sold + units, revenue + each * units, profit + (each - cost) * units
        elif kind == 3 and event["order_id"] in booked:
            units, total, gain = booked.pop(event["order_id"])
            stock, returned, revenue, profit = stock + units, returned + units, revenue - total, profit - gain
        elif kind == 4:
            stock += event["units"] or 0
        elif kind == 5:
            price = nudged(price, cost, event["pct_change"])
    return stock, price, sold, returned, revenue, profit


@pytest.mark.parametrize("seed", [1, 2])
def test_outcome_equals_one_event_after_the_other(spark, scratch, seed):
    draw = random.Random(seed)
    items = [product(f"P{i}", selling_price=draw.uniform(40, 900), cost_price=draw.uniform(5, 300), discount=draw.choice([None, 0.0, 15.0]),
                     quantity=draw.choice([-2, 0, 3, 30])) for i in range(6)]
    pick = lambda: "P1" if draw.random() < 0.5 else f"P{draw.randrange(8)}"  # one best seller; two are in no catalogue
    when = lambda: at(draw.randrange(300) * 11)
    maybe = lambda value: value if draw.random() < 0.3 else None
    lines = [line(f"o{i:04}", product_id=pick(), quantity=draw.randrange(5), ts=when(), customer_id=draw.choice(["C1", None]), manual=i % 9 == 0, is_return=i % 13 == 0) for i in range(400)]
    tables = {
        "product_edits": [dict(edit_id=i, product_id=pick(), ts=when(), selling_price=maybe(draw.uniform(40, 900)), cost_price=maybe(draw.uniform(5, 300)),
                               discount=maybe(float(draw.randrange(80))), quantity=maybe(draw.randrange(-1, 9))) for i in range(40)],
        "order_lines": lines + lines[:20],
        "return_requests": [dict(request_id=i, order_id=draw.choice([f"o{draw.randrange(400):04}", None, "unknown"]), ts=when()) for i in range(400)],
        "restocks": [dict(restock_id=i, product_id=pick(), ts=when(), units=draw.choice([None, 0, 5, 20])) for i in range(60)],
        "price_nudges": [dict(nudge_id=i, product_id=pick(), ts=when(), pct_change=round(draw.uniform(-0.15, 0.12), 4)) for i in range(80)],
    }
    events = []
    for cart in range(60):
        begun = draw.randrange(3000)
        events += [dict(event_id=cart * 10 + i, cart_id=cart, customer_id="C1", action="add", product_id=pick(), quantity=draw.randrange(1, 12), ts=at(begun + i)) for i in range(4)]
        if cart % 4:
            events.append(dict(event_id=cart * 10 + 9, cart_id=cart, customer_id="C1", action="checkout", ts=at(begun + 9), payment_method="UPI", eta_minutes=30))
    tables["cart_events"] = events
    frames = {name: frame(spark, name, rows) for name, rows in tables.items()}
    raw = frame(spark, "products", items)
    done_at = {e["cart_id"]: e["ts"] for e in events if e["action"] == "checkout"}
    held = [(r.cart_id, r.product_id, r.quantity, done_at[r.cart_id]) for r in carts.cart_state(frames["cart_events"], raw).where("checked_out").collect()]
    store = Store(os.path.join(scratch, "store"))
    load_catalog(spark, raw, store.products)
    load_customers(spark, frame(spark, "customers", [dict(customer_id="C1", segment="New", total_orders=0, total_spent=0.0, loyalty_points=0, joined_date=at())]), store.customers)
    steps = price_steps(raw, frames["product_edits"], frames.pop("price_nudges"))
    found = {r.id: tuple(r)[1:] for r in commit_replay(spark, store, "period", steps, **frames).collect()}
    assert found == {i["id"]: step_by_step(i, tables, held) for i in items}
    assert sum(f[3] for f in found.values()) > 0

    stored = spark.read.parquet(store.order_lines)
    total = lambda: spark.read.parquet(store.order_lines).selectExpr("sum(total)").first()[0]
    assert total() == sum(f[4] for f in found.values())
    assert {r.id: (r.quantity, r.selling_price) for r in read_latest(spark, store.products).collect()} == {k: f[:2] for k, f in found.items()}
    assert read_latest(spark, store.customers).first().total_orders == stored.where("customer_id = 'C1' and not is_return").count()
    commit_replay(spark, store, "period", steps, **frames)
    assert total() == sum(f[4] for f in found.values())


def replayed_lines(spark, scratch, lines, returns=()):
    """The outcome per product and the stored ids of a store with two products of 10 units where only purchases and returns take place."""
    raw = frame(spark, "products", [product("A", quantity=10, selling_price=5.0, cost_price=1.0), product("B", quantity=10)])
    frames = {name: frame(spark, name, []) for name in ("product_edits", "cart_events", "restocks")}
    frames |= {"order_lines": frame(spark, "order_lines", lines), "return_requests": frame(spark, "return_requests", list(returns))}
    store = Store(os.path.join(scratch, "store"))
    load_catalog(spark, raw, store.products)
    steps = price_steps(raw, frames["product_edits"], frame(spark, "price_nudges", []))
    found = {r.id: (r.stock, r.units_sold, r.units_returned) for r in commit_replay(spark, store, "period", steps, **frames).collect()}
    return found, sorted(r.order_id for r in spark.read.parquet(store.order_lines).collect())


def test_odd_lines_and_repeated_rows(spark, scratch):
    """Lines without a time or product and lines of unknown products sell nothing; copies count once."""
    lines = [line("a", product_id="A", quantity=2), line("a", product_id="A", quantity=2), line("b", product_id=None), line("c", product_id="A", ts=None),
             line("d", product_id="unknown", quantity=3), line("", product_id="A", quantity=1), line("e", product_id="A", quantity=None)]
    returns = [dict(request_id=i, order_id=name, ts=at(days=1)) for i, name in enumerate(["a", "a", "c", "d", None, "", "e"])]
    found, ids = replayed_lines(spark, scratch, lines, returns)
    assert found == {"A": (10, 3, 3), "B": (10, 0, 0)}
    assert ids == ["", "-R", "a", "a-R"]


def test_bookings_are_read_once_for_their_lines_and_returns(spark, scratch):
    products = frame(spark, "products", [product("A")])
    path = os.path.join(scratch, "booked")
    spark.sql("""SELECT 'A' AS id, timestamp'2026-01-01' AS ts, 2 AS kind, 0L AS n, 'o1' AS s, 'C1' AS customer_id, 'UPI' AS payment_method, 30 AS eta_minutes,
                        timestamp'2026-01-02' AS returned_at, 2 AS quantity, 5.00bd AS unit_price, 1.00bd AS cost_price, 10.00bd AS total, 8.00bd AS profit""").write.parquet(path)
    lines = replay.booked_lines(spark.read.parquet(path), products)
    assert {(r.order_id, r.is_return, float(r.total), r.ts.day) for r in lines.collect()} == {("o1", False, 10.0, 1), ("o1-R", True, -10.0, 2)}
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
