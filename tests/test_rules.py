"""Boundary cases of the store's business rules, on hand-built rows."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from decimal import Decimal

from rows import at, frame, line, product

from emporium.operators import carts, catalog, customers, inventory, orders, pricing


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_bulk_tiers_thresholds(spark):
    cart = spark.createDataFrame([(1, f"P{q}", q, True) for q in (4, 5, 9, 10, 19, 20)],
                                 "cart_id long, product_id string, quantity int, checked_out boolean")
    got = {r.quantity: (r.bulk_discount, r.next_threshold, r.next_pct) for r in carts.bulk_tiers(cart).collect()}
    assert got == {4: (0, 5, 5), 5: (5, 10, 10), 9: (5, 10, 10), 10: (10, 20, 15), 19: (10, 20, 15),
                   20: (15, None, None)}


def test_price_lines_round_after_each_discount(spark):
    products = frame(spark, "products", [product("A", selling_price=1000.0, cost_price=700.0, discount=10.0),
                                         product("B", selling_price=999.0, cost_price=500.0, discount=15.0)])
    cart = spark.createDataFrame([(1, "A", 10, False), (2, "B", 20, False)],
                                 "cart_id long, product_id string, quantity int, checked_out boolean")
    got = by(carts.price_lines(cart, products), "product_id")
    assert got["A"].unit_price == Decimal("810.00") and got["A"].total == Decimal("8100.00")
    assert got["A"].profit == Decimal("1100.00")
    assert got["B"].unit_price == Decimal("721.78") and got["B"].total == Decimal("14435.60")


def test_price_quote_rounds_once(spark):
    products = frame(spark, "products", [product("B", selling_price=999.0, discount=15.0)])
    events = frame(spark, "cart_events", [dict(event_id=1, cart_id=1, action="add", product_id="B", quantity=20, ts=at())])
    (row,) = carts.price_quotes(events, products).collect()
    assert row.quote == Decimal("14435.55") and row.bulk_discount == 15


def test_cart_state_caps_at_stock_and_removes(spark):
    products = frame(spark, "products", [product("A", quantity=6), product("Z", quantity=0)])
    ev = [
        dict(event_id=1, cart_id=1, action="add", product_id="A", quantity=4, ts=at(1)),
        dict(event_id=2, cart_id=1, action="add", product_id="A", quantity=4, ts=at(2)),
        dict(event_id=3, cart_id=1, action="remove", product_id="A", ts=at(3)),
        dict(event_id=4, cart_id=1, action="add", product_id="A", quantity=0, ts=at(4)),
        dict(event_id=5, cart_id=1, action="add", product_id="Z", quantity=2, ts=at(5)),
        dict(event_id=6, cart_id=1, action="checkout", ts=at(6), payment_method="UPI", eta_minutes=30),
        dict(event_id=7, cart_id=1, action="add", product_id="A", quantity=3, ts=at(7)),
        dict(event_id=8, cart_id=2, action="add", product_id="A", quantity=None, ts=at(1)),
        dict(event_id=8, cart_id=2, action="add", product_id="A", quantity=None, ts=at(1)),
        dict(event_id=9, cart_id=2, action="add", product_id="A", quantity=-3, ts=at(2)),
        dict(event_id=10, cart_id=3, action="add", product_id="A", quantity=25, ts=at(2)),
    ]
    got = {(r.cart_id, r.product_id): (r.quantity, r.checked_out)
           for r in carts.cart_state(frame(spark, "cart_events", ev), products).collect()}
    assert got == {(1, "A"): (1, True), (2, "A"): (2, False), (3, "A"): (6, False)}


def test_cart_state_reads_events_and_checkouts_once(spark, scratch):
    """Also with odd events: no cart, no product, no time, and an unknown action."""
    ev = [
        dict(event_id=1, cart_id=None, action="add", product_id="A", quantity=2, ts=at(1)),
        dict(event_id=2, cart_id=None, action="remove", product_id="A", ts=at(2)),
        dict(event_id=3, cart_id=1, action="add", product_id="A", quantity=1, ts=None),
        dict(event_id=4, cart_id=1, action="remove", product_id=None, ts=at(2)),
        dict(event_id=5, cart_id=1, action=None, product_id="A", quantity=3, ts=at(3)),
        dict(event_id=6, cart_id=2, action="add", product_id="A", quantity=3, ts=None),
        dict(event_id=7, cart_id=2, action="remove", product_id="A", ts=at(1)),
        dict(event_id=8, cart_id=3, action="add", product_id="A", quantity=3, ts=at(5)),
        dict(event_id=9, cart_id=3, action="checkout", ts=None),
    ]
    path = os.path.join(scratch, "cart_events")
    frame(spark, "cart_events", ev).write.parquet(path)
    state = carts.cart_state(spark.read.parquet(path), frame(spark, "products", [product("A", quantity=6)]))
    assert {(r.cart_id, r.product_id, r.quantity, r.checked_out) for r in state.collect()} == {
        (None, "A", 2, False), (1, "A", 1, False), (3, "A", 3, True)}
    assert state._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 2


def test_checkouts_share_stock_in_order(spark):
    products = frame(spark, "products", [product("A", quantity=12, selling_price=100.0, discount=0.0)])
    ev = []
    for cart, qty in ((1, 8), (2, 10), (3, 1)):
        ev.append(dict(event_id=cart * 10, cart_id=cart, action="add", product_id="A", quantity=qty, ts=at(cart)))
        ev.append(dict(event_id=cart * 10 + 1, cart_id=cart, action="checkout", ts=at(10 + cart),
                       payment_method="UPI", eta_minutes=60, customer_id=None))
    events = frame(spark, "cart_events", ev)
    booked = by(carts.book_checkouts(events, products), "cart_id")
    assert set(booked) == {1, 2}
    assert booked[1].quantity == 8 and booked[1].unit_price == Decimal("95.00")
    assert booked[2].quantity == 4 and booked[2].unit_price == Decimal("100.00")
    assert booked[1].customer_id == "GUEST" and booked[1].confirmation_no != booked[2].confirmation_no
    receipts = by(carts.checkout_receipts(events, products), "cart_id")
    assert receipts[3].status == "failed" and receipts[3].units == 0 and receipts[1].discounted


def test_price_adjust_floor_and_rounding(spark):
    products = frame(spark, "products", [product("A", selling_price=1000.0, cost_price=950.0)])
    nudges = frame(spark, "price_nudges", [dict(nudge_id=1, product_id="A", ts=at(), pct_change=-0.04),
                                           dict(nudge_id=2, product_id="A", ts=at(), pct_change=0.05),
                                           dict(nudge_id=3, product_id="X", ts=at(), pct_change=0.05)])
    rows = pricing.price_adjust(products, nudges).collect()
    assert [(r.id, r.selling_price, r.nudges) for r in rows] == [("A", Decimal("1017.00"), 2)]


def test_flash_sale_ignores_starts_during_a_sale(spark):
    starts = frame(spark, "flash_starts", [
        dict(start_id=1, product_id="A", ts=at(0), duration_ticks=4),
        dict(start_id=2, product_id="A", ts=at(12), duration_ticks=4),
        dict(start_id=3, product_id="A", ts=at(24), duration_ticks=4),
        dict(start_id=4, product_id="A", ts=at(30), duration_ticks=None),
    ])
    got = sorted((r.start_id, r.end_ts) for r in pricing.flash_sale_status(starts).collect())
    assert [g[0] for g in got] == [1, 3]
    lines = frame(spark, "order_lines", [line("a", product_id="A", ts=at(23)), line("b", product_id="A", ts=at(48)),
                                         line("c", product_id="A", ts=at(47, 0))])
    checks = by(pricing.flash_sale_checks(lines, pricing.flash_sale_status(starts)), "order_id")
    assert checks["a"].on_sale and checks["a"].start_id == 1 and checks["a"].remaining_seconds == 60
    assert not checks["b"].on_sale and checks["c"].start_id == 3


def test_stock_ledger_clamps_every_step(spark):
    products = frame(spark, "products", [product("A", quantity=5), product("B", quantity=-4)])
    lines = frame(spark, "order_lines", [line("s1", product_id="A", quantity=8, ts=at(1)),
                                         line("s1", product_id="A", quantity=8, ts=at(1)),
                                         line("r1", product_id="A", quantity=3, ts=at(2), is_return=True)])
    restocks = frame(spark, "restocks", [dict(restock_id=1, product_id="B", ts=at(1), units=2),
                                         dict(restock_id=2, product_id="B", ts=at(90), units=None),
                                         dict(restock_id=3, product_id="B", ts=at(200), units=7)])
    got = [(r.move_id, r.stock_after) for r in
           inventory.stock_ledger(products, lines, restocks).orderBy("product_id", "ts").collect()]
    assert got == [("Os1", 0), ("Or1", 3), ("R1", 0), ("R2", 0), ("R3", 7)]


def test_stock_buckets_and_health(spark):
    products = frame(spark, "products", [product(str(q), quantity=q) for q in (0, 1, 15, 16, 150, 151)])
    status = {r.status: r.products for r in inventory.inventory_status(products).collect()}
    assert status == {"Out of Stock": 1, "Low Stock": 2, "In Stock": 2, "Overstocked": 1}
    (h,) = inventory.inventory_health(products).collect()
    assert (h.health_pct, h.label) == (Decimal("50.0"), "Needs attention")
    (e,) = inventory.inventory_health(products.limit(0)).collect()
    assert (e.health_pct, e.label) == (Decimal("100.0"), "Healthy")


def test_customer_rollup_segments(spark):
    custs = frame(spark, "customers", [
        dict(customer_id=c, segment="New", total_orders=0, total_spent=0.0, loyalty_points=0, joined_date=at(days=-5))
        for c in ("A", "B", "C", "D", "E")
    ])
    ls = [line("a1", customer_id="A", total=74999.99), line("a2", customer_id="A", total=0.0)]
    ls += [line(f"b{i}", customer_id="B", total=100.0) for i in range(3)]
    ls += [line("c1", customer_id="C", total=75000.0)]
    ls += [line(f"d{i}", customer_id="D", total=10.0) for i in range(15)]
    ls += [line("x", customer_id="GUEST", total=5.0), line("y", customer_id="E", is_return=True, total=-5.0)]
    got = by(customers.customer_rollup(custs, frame(spark, "order_lines", ls)), "customer_id")
    assert [(got[c].segment, got[c].loyalty_points) for c in "ABCD"] == [
        ("New", 749), ("Regular", 3), ("VIP", 750), ("VIP", 1)]
    assert got["E"].total_orders == 0 and got["E"].segment == "New"


def test_cart_totals_free_shipping(spark):
    priced = spark.createDataFrame([(1, 1, Decimal("998.99")), (2, 1, Decimal("999.00"))],
                                   "cart_id long, quantity int, total decimal(18,2)")
    got = by(carts.cart_totals(priced), "cart_id")
    assert got[1].amount_needed == Decimal("0.01") and not got[1].free_shipping
    assert got[2].free_shipping and got[2].progress == 1.0


def test_inactive_days_round_down(spark):
    as_of = datetime(2026, 12, 31, tzinfo=timezone.utc)
    custs = frame(spark, "customers", [
        dict(customer_id="A", name="a", segment="New", total_orders=1, total_spent=1.0, loyalty_points=0,
             joined_date=at(), last_order_ts=datetime(2026, 12, 28, 0, 1, tzinfo=timezone.utc)),
        dict(customer_id="B", name="b", segment="New", total_orders=1, total_spent=1.0, loyalty_points=0,
             joined_date=at(), last_order_ts=datetime(2026, 12, 28, 0, 0, tzinfo=timezone.utc)),
        dict(customer_id="C", name="c", segment="New", total_orders=2, total_spent=1.0, loyalty_points=0,
             joined_date=at(), last_order_ts=None),
        dict(customer_id="D", name="d", segment="New", total_orders=0, total_spent=0.0, loyalty_points=0,
             joined_date=at(), last_order_ts=None),
    ])
    got = by(customers.inactive_customers(custs, frame(spark, "order_lines", []), as_of), "customer_id")
    assert {k: v.idle_days for k, v in got.items()} == {"B": 3, "C": 999}
    assert all(v.n_inactive == 2 for v in got.values())


def test_delivery_status_thresholds(spark):
    ts = datetime(2026, 12, 1, tzinfo=timezone.utc)
    lines = []
    for i, secs in enumerate((1079, 1080, 2376, 3600)):
        lines.append(line(f"o{i}", manual=True, confirmation_no=f"ORD-{i}", ts=ts,
                          delivery_date=ts.replace(hour=1)))
    df = frame(spark, "order_lines", lines)
    from datetime import timedelta

    got = []
    for i, secs in enumerate((1079, 1080, 2376, 3600)):
        rows = orders.delivery_status(df, ts + timedelta(seconds=secs)).where(f"confirmation_no = 'ORD-{i}'").collect()
        got.append(rows[0].status)
    assert got == ["Processing", "Shipped", "Out for delivery", "Delivered"]


def test_browse_needs_whole_phrase_search_needs_every_word(spark):
    products = frame(spark, "products", [product("A", name="red widget"), product("B", name="blue lamp")])
    assert catalog.catalog_browse(products, phrase="widget red").count() == 0
    assert [r.id for r in catalog.product_search(products, term="widget red").collect()] == ["A"]
    assert catalog.product_search(products, term="   ").count() == 0
    assert catalog.catalog_browse(products, phrase="  red w_dget ").count() == 1


def test_book_returns_first_request_only(spark):
    lines = frame(spark, "order_lines", [line("s1", total=100.0, profit=40.0), line("r0", is_return=True, total=-5.0)])
    reqs = frame(spark, "return_requests", [
        dict(request_id=2, order_id="s1", ts=at(60)), dict(request_id=1, order_id="s1", ts=at(60)),
        dict(request_id=3, order_id="S1", ts=at(1)), dict(request_id=4, order_id="r0", ts=at(1)),
        dict(request_id=5, order_id=None, ts=at(1)),
    ])
    (r,) = orders.book_returns(reqs, lines).collect()
    assert (r.order_id, r.total, r.profit, r.sale_order_id) == ("s1-R", Decimal("-100.00"), Decimal("-40.00"), "s1")
    assert r.ts.replace(tzinfo=None) == at(60).replace(tzinfo=None)
    rejected = {x.request_id: x.reason for x in orders.rejected_returns(reqs, lines).collect()}
    assert rejected == {2: "already_requested", 3: "unknown_order", 4: "is_return_line", 5: "missing_order_id"}
