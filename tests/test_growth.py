"""Large tables are read, sorted and sent no more often than their job needs. Every row is made up for the tests."""

from __future__ import annotations

import re
from emporium.operators.carts import sale_requests
from emporium.operators.cube import sales_cube
from emporium.operators.messages import message_slots, shopper_answers
from rows import at, frame, line, product


def _message(n: int, text: str, channel: str = "shopper") -> dict:
    return dict(message_id=n, channel=channel, customer_id="C1", ts=at(days=1), text=text)


def test_purchase_requests_are_filtered_before_copies_are_dropped(spark):
    lines = [line("a"), line("a"), line("b", manual=True), line("c", is_return=True), line("d", product_id=None)]
    requests = sale_requests(frame(spark, "order_lines", lines))
    assert [r.request_id for r in requests.collect()] == ["a"]
    plan = requests._jdf.queryExecution().optimizedPlan().toString()
    assert "manual" not in plan[: plan.index("Aggregate")] + plan.split("Aggregate")[1].split("\n")[0]


def test_subtotals_do_not_multiply_the_rows_of_customers(spark):
    lines = [line("a"), line("b", ts=at(days=40)), line("c", ts=at(days=40), category="Pets"), line("d", customer_id="C2"),
             line("e", customer_id="C3", is_return=True), line("f", customer_id="nobody")]
    people = [dict(customer_id=c, name=c, city="Hatherly", segment="New") for c in ("C1", "C2", "C3")]
    cube = sales_cube(frame(spark, "order_lines", lines), frame(spark, "customers", people))
    buyers = {(r.grouped_by, str(r.month)[:7], r.category): r.buyers for r in cube.where("city is null and segment is null").collect()
              if "city" not in r.grouped_by and "segment" not in r.grouped_by}
    assert buyers == {
        ("", "None", None): 2, ("month", "2026-10", None): 2, ("month", "2026-11", None): 1, ("category", "None", "Tools"): 2,
        ("category", "None", "Pets"): 1, ("month,category", "2026-10", "Tools"): 2, ("month,category", "2026-11", "Tools"): 1,
        ("month,category", "2026-11", "Pets"): 1}
    expands = [x for x in cube._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Expand" in x]
    assert expands and not any("customer_id" in x for x in expands)


def test_shopper_answers_read_the_order_lines_once(spark, scratch):
    frame(spark, "order_lines", [line("a", manual=True), line("b", customer_id="C2")]).write.parquet(f"{scratch}/lines")
    messages = frame(spark, "messages", [_message(1, "my orders"), _message(2, "thanks")])
    answers = shopper_answers(messages, frame(spark, "customers", []), spark.read.parquet(f"{scratch}/lines"), frame(spark, "products", [product("P1")]))
    assert {(r.message_id, r.status, r.item_id) for r in answers.collect()} == {(1, "ok", "a"), (2, "no_data", None)}
    assert not any(f"{scratch}/lines" in path for path in answers.inputFiles())


def test_slots_broadcast_neither_messages_nor_names(spark):
    messages = frame(spark, "messages", [_message(1, "price of acme tools"), _message(2, "find Ines", "admin")])
    people = [dict(customer_id="C1", name="Ines Oakes", city="Hatherly", segment="New")]
    slots = message_slots(messages, frame(spark, "products", [product("P1")]), frame(spark, "customers", people))
    got = {r.message_id: (r.customer_term, r.product_term, r.category) for r in slots.collect()}
    assert got == {1: (None, "acme tool", "Tools"), 2: ("ine", None, None)}
    plan = slots._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(r"BroadcastHashJoin \[(?:message_id|__word|__key)#", plan)
