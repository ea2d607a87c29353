"""Visits credited with sales, and customers forgotten on request, on rows made up for the tests."""

from __future__ import annotations

from rows import at, frame, line

from emporium.operators import attribution, cube
from emporium.plans import privacy
from emporium.sources.loaders import read_latest


def test_a_sale_is_credited_to_the_latest_visit_of_24_hours(spark):
    def visit(n, minutes, device="web", customer="C1"):
        return dict(visit_id=n, ts=at(minutes), customer_id=customer, device=device)

    visits = frame(spark, "visits", [
        visit(1, 600), visit(2, 600, "ios"), visit(2, 600, "ios"), visit(3, 1500, "android", "C2"), visit(4, 5000, None), visit(5, 9, "web", None),
    ])
    lines = frame(spark, "order_lines", [
        line("tie", ts=at(600)), line("next day", ts=at(600 + 1440)), line("too late", ts=at(601 + 1440)), line("too early", ts=at(599)),
        line("other", ts=at(1501), customer_id="C2"), line("other", ts=at(1501), customer_id="C2"), line("guest", ts=at(700), customer_id="GUEST"),
        line("nobody", ts=at(700), customer_id=None), line("back", ts=at(601), is_return=True, total=-100.0),
    ])
    got = {r.device: (r.visits, r.buying_visits, r.sales_lines, int(r.revenue), r.conversion) for r in attribution.sales_by_device(lines, visits).collect()}
    assert got == {
        "web": (1, 0, 0, 0, 0.0), "ios": (1, 1, 2, 200, 1.0), "android": (1, 1, 1, 100, 1.0),
        "(unknown)": (1, 0, 0, 0, 0.0), "(no visit)": (0, 0, 4, 400, None),
    }


def test_no_lines_give_no_totals(spark):
    none = frame(spark, "order_lines", [])
    assert cube.sales_cube(none, frame(spark, "customers", [dict(customer_id="C1")])).count() == 0
    assert attribution.sales_by_device(none, frame(spark, "visits", [])).count() == 0


def test_forgetting_in_turn_equals_forgetting_at_once(spark, scratch):
    tables = {
        "customers": frame(spark, "customers", [dict(customer_id=c, name=c) for c in ("C1", "C2", "C3")]),
        "order_lines": frame(spark, "order_lines", [line("a"), line("a"), line("b", customer_id="C2"), line("c", customer_id="C3"), line("d", customer_id=None)]),
        "visits": frame(spark, "visits", [dict(visit_id=1, customer_id="C1", ts=at()), dict(visit_id=2, ts=at())]),
        "messages": frame(spark, "messages", [dict(message_id=1, customer_id="C2", text="call me"), dict(message_id=2, text="stock?")]),
    }

    def ids(*names):
        return spark.createDataFrame([(n,) for n in names], "id string")

    def rows(found):
        return sorted(map(str, privacy.personal_rows(found).collect()))

    once = privacy.forget_customers(spark, tables, ids("C1", "C2", "C1", None), f"{scratch}/once")
    first = privacy.forget_customers(spark, tables, ids("C1"), f"{scratch}/turns")
    turns = privacy.forget_customers(spark, first, ids("C2"), f"{scratch}/turns")
    again = privacy.forget_customers(spark, turns, ids("C1", "C2"), f"{scratch}/turns")
    assert rows(once) == rows(turns) == rows(again)
    assert {r.order_id: r.customer_id for r in once["order_lines"].collect()} == {"a": "GUEST", "b": "GUEST", "c": "C3", "d": None}
    assert [r.name for r in read_latest(spark, f"{scratch}/turns/customers").collect()] == ["C3"]
    assert {r.message_id: r.text for r in once["messages"].collect()} == {1: None, 2: "stock?"}
    assert once["order_lines"].columns == tables["order_lines"].columns
