"""Price versions against a step-by-step replay, with parts so small that a product's history spans many. Every row is made up for the tests."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from rows import at, frame, line, product

from emporium.operators import price_history as prices

CENT = Decimal("0.01")


def decimal(value) -> Decimal:
    return Decimal(str(value)).quantize(CENT, ROUND_HALF_UP)


def nudged(price: Decimal, cost: Decimal, change: float) -> Decimal:
    moved = (price * (1 + Decimal(str(change)))).quantize(Decimal(1), ROUND_HALF_UP)
    return max(moved, (cost * Decimal("1.02")).quantize(CENT, ROUND_HALF_UP))


def versions(item: dict, edits: list[dict], nudges: list[dict]) -> list[tuple]:
    """The product's versions, one change after the other."""
    now = (decimal(item["selling_price"]), decimal(item["cost_price"]), decimal(item["discount"] or 0))
    found = [(None, now)]
    events = [(e["ts"], 0, e["edit_id"], e) for e in edits] + [(n["ts"], 1, n["nudge_id"], n) for n in nudges]
    for ts, kind, _, event in sorted(events, key=lambda e: e[:3]):
        if kind:
            now = (nudged(now[0], now[1], event["pct_change"]), *now[1:])
        else:
            fields = ("selling_price", "cost_price", "discount")
            now = tuple(decimal(event[f]) if event.get(f) is not None else old for f, old in zip(fields, now))
        if found[-1][0] == ts:
            found.pop()
        if not found or found[-1][1] != now:
            found.append((ts, now))
    return found


@pytest.mark.parametrize("steps_per_part", [7, 100_000])
def test_versions_match_a_replay(spark, steps_per_part):
    draw = random.Random(steps_per_part)
    items = [product(f"P{i}", selling_price=draw.uniform(40, 900), cost_price=draw.uniform(5, 700), discount=draw.choice([None, 0.0, 15.0])) for i in range(12)]
    maybe = lambda value: value if draw.random() < 0.3 else None
    edits = [dict(edit_id=i, product_id=f"P{min(draw.randrange(20), 13)}", ts=at(draw.randrange(400) * 7), selling_price=maybe(draw.uniform(40, 900)),
                  cost_price=maybe(draw.uniform(5, 700)), discount=maybe(float(draw.randrange(80)))) for i in range(150)]
    nudges = [dict(nudge_id=i, product_id="P1" if draw.random() < 0.5 else f"P{draw.randrange(14)}", ts=at(draw.randrange(400) * 7),
                   pct_change=round(draw.uniform(-0.15, 0.12), 4)) for i in range(500)]
    table = frame(spark, "products", items)
    steps = prices.price_steps(table, frame(spark, "product_edits", edits), frame(spark, "price_nudges", nudges), steps_per_part)
    found: dict = {}
    for r in prices.price_history(table, steps).orderBy("id", "version").collect():
        found.setdefault(r.id, []).append(r)
    assert set(found) == {i["id"] for i in items}
    for item in items:
        mine = found[item["id"]]
        want = versions(item, [e for e in edits if e["product_id"] == item["id"]], [n for n in nudges if n["product_id"] == item["id"]])
        utc = lambda ts: None if ts is None else ts.timestamp()
        assert [(utc(r.valid_from), (r.selling_price, r.cost_price, r.discount)) for r in mine] == [(utc(ts), v) for ts, v in want]
        assert [r.version for r in mine] == list(range(1, len(mine) + 1))
        assert [r.valid_to for r in mine] == [r.valid_from for r in mine[1:]] + [None]


def test_every_sale_meets_the_version_in_force(spark):
    table = frame(spark, "products", [product("P1", selling_price=100.0), product("P2")])
    edits = frame(spark, "product_edits", [dict(edit_id=1, product_id="P1", ts=at(10), selling_price=80.0), dict(edit_id=2, product_id="P1", ts=at(days=9), selling_price=60.0)])
    history = prices.price_history(table, prices.price_steps(table, edits, frame(spark, "price_nudges", [])))
    sold = [line("a", ts=at(9)), line("b", ts=at(10), unit_price=70.0), line("c", ts=at(days=8)), line("d", ts=at(days=30)), line("e", product_id="P2"),
            line("a", ts=at(9)), line("r", is_return=True), line("u", product_id="unknown"), line("n", product_id=None)]
    found = {r.order_id: (r.version, float(r.list_price), float(r.reduction)) for r in prices.priced_sales(frame(spark, "order_lines", sold), history).collect()}
    assert found == {"a": (1, 100, 0), "b": (2, 80, 10), "c": (2, 80, -20), "d": (3, 60, -40), "e": (1, 100, 0)}
