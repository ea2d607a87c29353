"""Checks of delivered order lines against the feed's rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.sources.tables import distinct_lines

TOLERANCE = "0.005"
RULES = ("missing_product", "unknown_product", "bad_quantity", "bad_total", "bad_profit")


def _exact(col: str) -> Column:
    return F.col(col).cast("decimal(24,6)")


def checked_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct line with ``rule``: the first broken rule, or null."""
    lines = distinct_lines(
        order_lines, "product_id", "product_name", "category", "quantity", "unit_price", "unit_cost", "total",
        "profit", "is_return", "manual", "ts", "customer_id", "delivery_date", "confirmation_no", "payment_method",
    )
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("__known"))
    j = lines.join(known, "product_id", "left")
    sign = F.when(F.col("is_return"), F.lit(-1)).otherwise(F.lit(1))
    q = F.col("quantity")
    tol = F.lit(TOLERANCE).cast("decimal(24,6)")
    bad_total = F.abs(_exact("total") - sign * _exact("unit_price") * q) > tol
    bad_profit = F.abs(_exact("profit") - sign * (_exact("unit_price") - _exact("unit_cost")) * q) > tol
    rule = (
        F.when(F.col("product_id").isNull(), "missing_product")
        .when(F.col("__known").isNull(), "unknown_product")
        .when(q <= 0, "bad_quantity")
        .when(bad_total, "bad_total")
        .when(bad_profit, "bad_profit")
    )
    return j.withColumn("rule", rule).drop("__known")


def order_line_checks(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    return checked_lines(order_lines, products).select("order_id", "rule")


ORDER_LINE_CHECKS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, CASE
  WHEN l.product_id IS NULL THEN 'missing_product'
  WHEN p.id IS NULL THEN 'unknown_product'
  WHEN l.quantity <= 0 THEN 'bad_quantity'
  WHEN abs(CAST(l.total AS DECIMAL(24,6)) - (CASE WHEN l.is_return THEN -1 ELSE 1 END) * CAST(l.unit_price AS DECIMAL(24,6)) * l.quantity) > 0.005 THEN 'bad_total'
  WHEN abs(CAST(l.profit AS DECIMAL(24,6)) - (CASE WHEN l.is_return THEN -1 ELSE 1 END) * (CAST(l.unit_price AS DECIMAL(24,6)) - CAST(l.unit_cost AS DECIMAL(24,6))) * l.quantity) > 0.005 THEN 'bad_profit'
  END AS rule
FROM l LEFT JOIN products p ON p.id = l.product_id
"""
