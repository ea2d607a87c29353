"""Stock on hand: value, buckets, health and the clamped stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.timecols import utc_floor
from emporium import settings as S
from emporium.functions.money import money, money_sum, ratio_half_up
from emporium.functions.rules import stock_bucket
from emporium.functions.scan import clamped_balance
from emporium.sources.tables import distinct_lines, lines_of


def inventory_value(products: DataFrame) -> DataFrame:
    return products.agg(money_sum(F.col("quantity") * money("cost_price")).alias("inventory_value"))


INVENTORY_VALUE_SQL = """
SELECT CAST(COALESCE(SUM(quantity * CAST(cost_price AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS inventory_value FROM products
"""


def inventory_status(products: DataFrame) -> DataFrame:
    per = products.groupBy(stock_bucket(F.col("quantity")).alias("status")).agg(F.count("*").cast("long").alias("products"))
    # At most four rows: the share's total is a window over them.
    total = F.sum("products").over(Window.partitionBy(F.lit(1)))
    return per.select("status", "products", (F.col("products") / total).cast("double").alias("share"))


INVENTORY_STATUS_SQL = """
WITH b AS (SELECT CASE WHEN quantity = 0 THEN 'Out of Stock' WHEN quantity <= 15 THEN 'Low Stock'
                       WHEN quantity <= 150 THEN 'In Stock' ELSE 'Overstocked' END AS status FROM products)
SELECT status, CAST(COUNT(*) AS BIGINT) AS products, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM b GROUP BY status
"""


def health_columns(healthy, total):
    """``100 * healthy / total`` half-up to one decimal, and its label."""
    tenths = ratio_half_up(healthy * 1000, total)
    pct = F.when(total > 0, tenths / 10).otherwise(F.lit(100)).cast("decimal(4,1)")
    label = F.when(pct >= 80, "Healthy").when(pct >= 50, "Needs attention").otherwise("Critical")
    return pct, label


def inventory_health(products: DataFrame) -> DataFrame:
    agg = products.agg(
        F.count_if(F.col("quantity") > S.LOW_STOCK_MAX).cast("long").alias("healthy"),
        F.count("*").cast("long").alias("total"),
    )
    pct, label = health_columns(F.col("healthy"), F.col("total"))
    return agg.select(pct.alias("health_pct"), label.alias("label"))


INVENTORY_HEALTH_SQL = """
WITH a AS (SELECT COUNT(*) FILTER (WHERE quantity > 15) AS h, COUNT(*) AS n FROM products),
p AS (SELECT CAST(CASE WHEN n > 0 THEN floor((h * 2000 + n) / (2 * n)) / 10 ELSE 100 END AS DECIMAL(4,1)) AS health_pct FROM a)
SELECT health_pct, CASE WHEN health_pct >= 80 THEN 'Healthy' WHEN health_pct >= 50 THEN 'Needs attention' ELSE 'Critical' END AS label FROM p
"""


def stock_movements(
    products: DataFrame, order_lines: DataFrame, restocks: DataFrame, deduplicated: bool = False
) -> DataFrame:
    """Sales (-units), returns (+units) and restocks of catalogue products."""
    lines = lines_of(order_lines, "product_id", "quantity", "is_return", "ts", deduplicated=deduplicated)
    from_lines = lines.select(
        "product_id",
        F.concat(F.lit("O"), F.col("order_id")).alias("move_id"),
        "ts",
        F.when(F.col("is_return"), F.col("quantity")).otherwise(-F.col("quantity")).cast("int").alias("delta"),
    )
    from_restocks = restocks.select(
        "product_id",
        F.concat(F.lit("R"), F.col("restock_id").cast("string")).alias("move_id"),
        "ts",
        F.coalesce(F.col("units"), F.lit(0)).cast("int").alias("delta"),
    )
    known = products.select(F.col("id").alias("product_id"), F.col("quantity").alias("opening"))
    return from_lines.unionByName(from_restocks).join(known, "product_id", "inner")


def stock_ledger(
    products: DataFrame, order_lines: DataFrame, restocks: DataFrame, deduplicated: bool = False
) -> DataFrame:
    """Stock after every movement, clamped at zero after each step.

    A two-level scan: hour buckets of one product are scanned in parallel
    and stitched together by a small window over per-bucket summaries.
    """
    moves = stock_movements(products, order_lines, restocks, deduplicated)
    ledger = clamped_balance(
        moves,
        keys=["product_id"],
        order=[F.col("ts"), F.col("move_id")],
        delta="delta",
        opening="opening",
        bucket=utc_floor(F.col("ts"), 3600),
        out="stock_after",
    )
    return ledger.select("product_id", "move_id", "ts", "delta", F.col("stock_after").cast("int").alias("stock_after"))


STOCK_LEDGER_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT * FROM order_lines),
m AS (
  SELECT l.product_id, 'O' || l.order_id AS move_id, l.ts,
         CAST(CASE WHEN l.is_return THEN l.quantity ELSE -l.quantity END AS INTEGER) AS delta
  FROM l JOIN products p ON p.id = l.product_id
  UNION ALL
  SELECT r.product_id, 'R' || CAST(r.restock_id AS VARCHAR), r.ts, CAST(COALESCE(r.units, 0) AS INTEGER)
  FROM restocks r JOIN products p ON p.id = r.product_id),
s AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ts, move_id) AS i FROM m),
walk AS (
  SELECT s.product_id, s.i, s.move_id, s.ts, s.delta, greatest(p.quantity + s.delta, 0) AS q
  FROM s JOIN products p ON p.id = s.product_id WHERE s.i = 1
  UNION ALL
  SELECT s.product_id, s.i, s.move_id, s.ts, s.delta, greatest(w.q + s.delta, 0)
  FROM walk w JOIN s ON s.product_id = w.product_id AND s.i = w.i + 1)
SELECT product_id, move_id, ts, delta, CAST(q AS INTEGER) AS stock_after FROM walk
"""


def restock_forecast(
    products: DataFrame,
    order_lines: DataFrame,
    restocks: DataFrame,
    as_of=None,
    window_days: int = 14,
    lead_days: float = 7.0,
    reorder_point: int = S.REORDER_POINT,
) -> DataFrame:
    """Per product: stock at ``as_of``, daily units sold lately, days of stock left.

    Stock comes from the clamped ledger up to ``as_of``; the sales rate is
    the units of sales lines in the ``window_days`` before ``as_of`` per day.
    ``reorder`` is set below the reorder point or when stock runs out within
    ``lead_days``.
    """
    from datetime import timedelta

    from emporium.functions.timecols import ts_lit

    as_of = as_of or S.AS_OF
    until = ts_lit(as_of)
    lines = order_lines.where(F.col("ts") <= until)
    moves = restocks.where(F.col("ts") <= until)
    ledger = stock_ledger(products, lines, moves)
    last = ledger.groupBy("product_id").agg(F.max_by("stock_after", F.struct("ts", "move_id")).alias("__stock"))
    recent = distinct_lines(
        order_lines.where(
            ~F.col("is_return") & (F.col("ts") <= until) & (F.col("ts") > ts_lit(as_of - timedelta(days=window_days)))
        ),
        "product_id", "quantity",
    )
    rate = recent.groupBy("product_id").agg((F.sum("quantity") / F.lit(float(window_days))).alias("__rate"))
    j = products.select("id", "quantity").join(last, products.id == last.product_id, "left").drop("product_id")
    j = j.join(rate, j.id == rate.product_id, "left")
    stock = F.coalesce(F.col("__stock"), F.col("quantity")).cast("int")
    daily = F.coalesce(F.col("__rate"), F.lit(0.0)).cast("double")
    days_left = F.when(daily > 0, F.greatest(stock, F.lit(0)) / daily)
    return j.select(
        "id", stock.alias("stock"), daily.alias("daily_units"), days_left.alias("days_left"),
        ((stock < reorder_point) | F.coalesce(days_left < lead_days, F.lit(False))).alias("reorder"),
    )
