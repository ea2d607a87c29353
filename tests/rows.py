"""Small hand-built tables for boundary tests. Every row is made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from emporium.sources.schemas import RAW

T0 = datetime(2026, 10, 1, tzinfo=timezone.utc)


def at(minutes: float = 0, days: float = 0) -> datetime:
    return T0 + timedelta(minutes=minutes, days=days)


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s raw schema; unspecified columns are null."""
    schema = RAW[table]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def product(pid: str, **kw) -> dict:
    base = dict(id=pid, name=f"item {pid}", brand="acme", category="Tools", cost_price=50.0, selling_price=100.0,
                discount=0.0, quantity=10, rating=4.0, flash_sale=False, trending=False)
    base.update(kw)
    return base


def line(oid: str, **kw) -> dict:
    base = dict(order_id=oid, product_id="P1", product_name="item P1", category="Tools", quantity=1, unit_price=100.0,
                unit_cost=50.0, total=100.0, profit=50.0, is_return=False, manual=False, ts=at(), customer_id="C1",
                confirmation_no=oid)
    base.update(kw)
    return base
