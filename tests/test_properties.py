"""Properties checked against brute-force Python on generated rows."""

from __future__ import annotations

import math
import os
from datetime import timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import T0, frame

import oracle
from emporium.functions.scan import clamped_balance, running_sum
from emporium.functions.timecols import utc_floor
from emporium.operators import carts, customers
from emporium.plans import queries as Q

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Moves: mostly one hot product, spread over many hours so buckets matter.
moves_strategy = st.lists(
    st.tuples(st.sampled_from(["HOT", "HOT", "HOT", "B", "C"]), st.integers(0, 600), st.integers(-30, 30)),
    min_size=1, max_size=60,
)
openings_strategy = st.fixed_dictionaries({p: st.integers(-10, 40) for p in ("HOT", "B", "C")})


@SETTINGS
@given(moves=moves_strategy, openings=openings_strategy)
def test_clamped_balance_equals_step_by_step(spark, moves, openings):
    rows = [(p, T0 + timedelta(minutes=m), f"m{i:03d}", d, openings[p]) for i, (p, m, d) in enumerate(moves)]
    df = spark.createDataFrame(rows, "product_id string, ts timestamp, move_id string, delta int, opening int")
    got = {r.move_id: r.balance for r in clamped_balance(
        df, ["product_id"], [F.col("ts"), F.col("move_id")], "delta", "opening", utc_floor(F.col("ts"), 3600)
    ).collect()}
    want = {}
    for p in openings:
        q = openings[p]
        for pid, ts, mid, d, _ in sorted(r for r in rows if r[0] == p):
            q = max(q + d, 0)
            want[mid] = q
    assert got == want
    assert min(got.values()) >= 0


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 300), st.integers(-5, 5)), min_size=1, max_size=50))
def test_running_sum_without_key_is_a_global_prefix_sum(spark, values):
    rows = [(T0 + timedelta(minutes=m), f"k{i:03d}", v) for i, (m, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "ts timestamp, id string, v int")
    got = {r.id: r.running for r in running_sum(df, [], [F.col("ts"), F.col("id")], "v",
                                                utc_floor(F.col("ts"), 3600)).collect()}
    total, want = 0, {}
    for ts, i, v in sorted(rows):
        total += v
        want[i] = total
    assert got == want


@SETTINGS
@given(requests=st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 900), st.integers(-2, 9)),
                         min_size=1, max_size=40),
       stock=st.integers(-3, 25))
def test_booking_never_exceeds_stock_and_serves_in_order(spark, requests, stock):
    products = frame(spark, "products", [dict(id=p, name=p, category="c", cost_price=1.0, selling_price=2.0,
                                              discount=None, quantity=stock, flash_sale=False, trending=False)
                                         for p in ("A", "B")])
    rows = [(f"r{i:03d}", p, "C", q, T0 + timedelta(minutes=m)) for i, (p, m, q) in enumerate(requests)]
    req = spark.createDataFrame(rows, "request_id string, product_id string, customer_id string, quantity int, ts timestamp")
    got = {r.request_id: r.quantity for r in carts.book_sales(req, products).collect()}
    want = {}
    left = {"A": max(stock, 0), "B": max(stock, 0)}
    for rid, p, _, q, ts in sorted(rows, key=lambda r: (r[4], r[0])):
        n = min(max(q, 0), left[p])
        if n > 0:
            want[rid] = n
            left[p] -= n
    assert got == want


def test_rollup_in_two_batches_equals_one(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    from emporium.sources.tables import read_table

    custs = read_table(spark, folder, "customers")
    lines = read_table(spark, folder, "order_lines")
    first = lines.where(F.col("ts") < F.lit("2026-11-15").cast("timestamp"))
    second = lines.where(F.col("ts") >= F.lit("2026-11-15").cast("timestamp"))
    once = customers.customer_rollup(custs, lines)
    stepped = customers.customer_rollup(
        customers.customer_rollup(custs, first).withColumn("total_spent", F.col("total_spent").cast("double")), second
    )
    assert oracle.rows_of_spark(once) == oracle.rows_of_spark(stepped.select(*once.columns))


def test_daily_visitors_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    est = {r.day: r.visitors for r in Q.approx_daily_visitors(spark, folder).collect()}
    exact = dict(oracle.duck(folder).execute(
        "SELECT CAST(timezone('UTC', ts) AS DATE), COUNT(DISTINCT customer_id) FROM visits "
        "WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**12)), min_size=1, max_size=20))
def test_ratio_half_up_is_exact(spark, pairs):
    from emporium.functions.money import ratio_half_up

    df = spark.createDataFrame([(str(a), b) for a, b in pairs], "a string, b long")
    got = [r.q for r in df.select(ratio_half_up(F.col("a").cast("decimal(38,0)"), F.col("b")).alias("q")).collect()]
    want = []
    for a, b in pairs:
        q, r = divmod(abs(a), b)
        q += 1 if 2 * r >= b else 0
        want.append(-q if a < 0 else q)
    assert [int(x) for x in got] == want


@SETTINGS
@given(carts_spec=st.lists(st.tuples(st.integers(1, 30), st.integers(0, 500), st.integers(1, 3)), min_size=1,
                           max_size=12),
       stock=st.integers(-2, 40))
def test_checkouts_equal_serving_carts_one_by_one(spark, carts_spec, stock):
    """Every cart adds product A (a hot product) and checks out; carts are served in checkout order."""
    products = frame(spark, "products", [dict(id="A", name="A", category="c", cost_price=50.0, selling_price=100.0,
                                              discount=10.0, quantity=stock, flash_sale=False, trending=False)])
    events = []
    for cart, (qty, minute, adds) in enumerate(carts_spec, start=1):
        for k in range(adds):
            events.append(dict(event_id=cart * 100 + k, cart_id=cart, action="add", product_id="A", quantity=qty,
                               ts=T0 + timedelta(minutes=minute, seconds=k)))
        events.append(dict(event_id=cart * 100 + 50, cart_id=cart, action="checkout", payment_method="UPI",
                           eta_minutes=30, ts=T0 + timedelta(minutes=minute, seconds=30)))
    got = {r.cart_id: (r.quantity, r.unit_price) for r in
           carts.book_checkouts(frame(spark, "cart_events", events), products).collect()}
    want, left = {}, max(stock, 0)
    order = sorted(range(1, len(carts_spec) + 1), key=lambda c: (carts_spec[c - 1][1], c))
    for cart in order:
        qty, _, adds = carts_spec[cart - 1]
        held = min(qty * adds, stock) if stock > 0 else 0
        n = min(held, left)
        if n > 0:
            left -= n
            bulk = 15 if n >= 20 else 10 if n >= 10 else 5 if n >= 5 else 0
            price = Decimal("90.00")
            if bulk:
                price = (price * (100 - bulk) / 100).quantize(Decimal("0.01"))
            want[cart] = (n, price)
    assert got == want


@SETTINGS
@given(events=st.lists(st.tuples(st.sampled_from(["add", "add", "add", "remove", "checkout"]),
                                 st.sampled_from(["A", "B", "Z"]),
                                 st.one_of(st.none(), st.integers(-3, 30))),
                       min_size=1, max_size=25),
       stock_a=st.integers(-2, 20), stock_b=st.integers(0, 5))
def test_cart_state_equals_replaying_events(spark, events, stock_a, stock_b):
    stock = {"A": stock_a, "B": stock_b}  # Z is not in the catalogue
    products = frame(spark, "products", [dict(id=p, name=p, category="c", cost_price=1.0, selling_price=2.0,
                                              quantity=q, flash_sale=False, trending=False) for p, q in stock.items()])
    rows = []
    for i, (action, pid, qty) in enumerate(events):
        rows.append(dict(event_id=i, cart_id=1, action=action, ts=T0 + timedelta(seconds=i),
                         product_id=None if action == "checkout" else pid, quantity=qty if action == "add" else None))
    got = {r.product_id: r.quantity for r in carts.cart_state(frame(spark, "cart_events", rows), products).collect()}
    held: dict[str, int] = {}
    for action, pid, qty in events:
        if action == "checkout":
            break
        if action == "remove":
            held.pop(pid, None)
            continue
        s = stock.get(pid)
        if s is None or s <= 0:
            continue
        h = held.get(pid, 0)
        if h >= s:
            continue
        r = 1 if qty in (None, 0) else qty
        held[pid] = h + max(1, min(r, s - h))
    assert got == held
