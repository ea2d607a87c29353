"""Business rules as column expressions: stock buckets, segments, delivery."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium import settings as S


def stock_bucket(quantity: Column) -> Column:
    """First fitting bucket: 0 out, up to 15 low (negatives too), up to 150 in, else over."""
    return (
        F.when(quantity == 0, "Out of Stock")
        .when(quantity <= S.LOW_STOCK_MAX, "Low Stock")
        .when(quantity <= S.IN_STOCK_MAX, "In Stock")
        .otherwise("Overstocked")
    )


def availability(quantity: Column) -> Column:
    return F.when(quantity <= 0, "out").when(quantity <= S.LOW_STOCK_MAX, "low").otherwise("in")


def segment(total_orders: Column, total_spent: Column) -> Column:
    return (
        F.when((total_spent >= S.VIP_SPEND) | (total_orders >= S.VIP_LINES), "VIP")
        .when(total_orders >= S.REGULAR_LINES, "Regular")
        .otherwise("New")
    )


def loyalty_points(total_spent: Column) -> Column:
    return F.floor(total_spent / F.lit(S.POINTS_PER)).cast("int")


def delivery_status(order_ts: Column, delivery_date: Column, now: Column) -> Column:
    """Status from the share of the promised span elapsed, compared exactly.

    Works on whole microseconds: ``elapsed / span >= r`` is tested as
    ``elapsed * 100 >= span * (100 r)``.
    """
    span = F.unix_micros(delivery_date) - F.unix_micros(order_ts)
    elapsed = F.unix_micros(now) - F.unix_micros(order_ts)
    def reached(share: float) -> Column:
        return elapsed * 100 >= span * F.lit(int(round(share * 100)))

    return (
        F.when(delivery_date.isNull() | order_ts.isNull(), "Processing")
        .when(span <= 0, "Delivered")
        .when(reached(S.DELIVERED_AT), "Delivered")
        .when(reached(S.OUT_FOR_DELIVERY_AT), "Out for delivery")
        .when(reached(S.SHIPPED_AT), "Shipped")
        .otherwise("Processing")
    )
