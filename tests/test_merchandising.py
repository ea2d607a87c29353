"""Reports built on the booking and pricing jobs, against brute force."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from rows import at, frame, line, product

from emporium.operators import inventory, pricing


def test_flash_sale_uplift_splits_sales_lines(spark):
    starts = frame(spark, "flash_starts", [dict(start_id=1, product_id="A", ts=at(0), duration_ticks=10)])
    lines = frame(spark, "order_lines", [
        line("a", product_id="A", ts=at(5), quantity=2, total=20.0),
        line("b", product_id="A", ts=at(59), quantity=1, total=10.0),
        line("c", product_id="A", ts=at(60), quantity=3, total=30.0),
        line("c", product_id="A", ts=at(60), quantity=3, total=30.0),
        line("d", product_id="A", ts=at(61), quantity=1, total=-10.0, is_return=True),
        line("e", product_id="B", ts=at(5), quantity=4, total=40.0),
    ])
    got = {r.product_id: r for r in pricing.flash_sale_uplift(lines, pricing.flash_sale_status(starts)).collect()}
    a, b = got["A"], got["B"]
    assert (a.sale_lines, a.sale_units, a.sale_revenue) == (2, 3, Decimal("30.00"))
    assert (a.other_lines, a.other_units, a.other_revenue) == (1, 3, Decimal("30.00"))
    assert a.sale_hours == 1.0 and b.sale_hours == 0.0 and b.other_units == 4 and b.sale_lines == 0


def test_restock_forecast(spark):
    as_of = at(days=30)
    products = frame(spark, "products", [product("A", quantity=50), product("B", quantity=10), product("C", quantity=100)])
    lines = frame(spark, "order_lines", [
        line("a1", product_id="A", quantity=7, ts=as_of - timedelta(days=20)),
        line("a2", product_id="A", quantity=14, ts=as_of - timedelta(days=2)),
        line("a3", product_id="A", quantity=5, ts=as_of + timedelta(days=1)),
        line("b1", product_id="B", quantity=28, ts=as_of - timedelta(days=1)),
    ])
    restocks = frame(spark, "restocks", [dict(restock_id=1, product_id="B", ts=as_of + timedelta(hours=1), units=99)])
    got = {r.id: r for r in inventory.restock_forecast(products, lines, restocks, as_of=as_of).collect()}
    assert (got["A"].stock, got["A"].daily_units, got["A"].days_left, got["A"].reorder) == (29, 1.0, 29.0, True)
    assert (got["B"].stock, got["B"].daily_units, got["B"].days_left, got["B"].reorder) == (0, 2.0, 0.0, True)
    assert (got["C"].stock, got["C"].daily_units, got["C"].days_left, got["C"].reorder) == (100, 0.0, None, False)
