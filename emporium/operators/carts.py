"""Carts, pricing of cart lines, and booking carts and purchases against stock.

Cart contents need no ordered replay: once a product is on a cart its held
units only grow until a remove, and every add is capped by stock, so the
held quantity is ``least(stock, units added since the last remove)``. That is
one window and an aggregate per (cart, product).

Booking serves carts (or requests) in order against shared stock. With
``C`` the running demand of a product in serving order, a line books
``least(C, stock) - least(C - wanted, stock)`` units; ``C`` comes from a
two-level running sum, so a best seller is scanned by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.timecols import utc_floor
from emporium import settings as S
from emporium.functions.money import (
    MONEY_TYPE,
    bulk_percent,
    money,
    money_sum,
    next_tier,
    percent,
    ratio_half_up,
    unit_price,
)
from emporium.functions.scan import running_sum
from emporium.sources.tables import distinct_by, distinct_lines

def _event() -> Column:
    """An event's place in its cart: (ts, event_id)."""
    return F.struct(F.col("ts"), F.col("event_id"))


def _events(cart_events: DataFrame) -> DataFrame:
    return distinct_by(
        cart_events, "event_id", "cart_id", "customer_id", "action", "product_id", "quantity", "ts",
        "payment_method", "eta_minutes",
    )


def first_checkouts(cart_events: DataFrame) -> DataFrame:
    """Each checked-out cart's first checkout event: time, payment, ETA."""
    # The least of equal copies is the same as that of one.
    first = cart_events.where(F.col("action") == "checkout").groupBy("cart_id").agg(
        F.min(F.struct("ts", "event_id", "payment_method", "eta_minutes", "customer_id")).alias("c")
    )
    return first.select(
        "cart_id",
        F.col("c.ts").alias("checkout_ts"),
        F.col("c.event_id").alias("checkout_event_id"),
        F.col("c.payment_method").alias("payment_method"),
        F.col("c.eta_minutes").alias("eta_minutes"),
        F.col("c.customer_id").alias("customer_id"),
    )


def cart_state(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Every cart's contents at its first checkout, or at the end."""
    # Copies of an event are equal, so the filter may come first.
    events = _events(cart_events.where(F.col("action").isin("add", "remove") & F.col("product_id").isNotNull()))
    cut = first_checkouts(cart_events).select("cart_id", "checkout_ts", "checkout_event_id", F.lit(True).alias("checked_out"))
    kept = events.join(cut, "cart_id", "left").where(
        F.col("checkout_ts").isNull() | (_event() < F.struct(F.col("checkout_ts"), F.col("checkout_event_id")))
    )
    # An add counts unless a remove of its product follows; nothing is taken out of an unnamed cart.
    onwards = Window.partitionBy("cart_id", "product_id").orderBy(F.col("ts").desc(), F.col("event_id").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remove = (F.col("action") == "remove") & F.col("cart_id").isNotNull()
    units = F.greatest(F.lit(1), F.coalesce(F.col("quantity"), F.lit(1)))
    added = (
        kept.withColumn("removed", F.max(remove).over(onwards))
        .where((F.col("action") == "add") & ~F.col("removed"))
        .groupBy("cart_id", "product_id", "checked_out")
        .agg(F.sum(units.cast("long")).alias("added"))
    )
    stock = products.select(F.col("id").alias("product_id"), F.col("quantity").alias("stock")).where(F.col("stock") > 0)
    return added.join(stock, "product_id", "inner").select(
        "cart_id", "product_id", F.least(F.col("added"), F.col("stock")).cast("int").alias("quantity"),
        F.coalesce(F.col("checked_out"), F.lit(False)).alias("checked_out"),
    )


CART_STATE_CTES = """
WITH RECURSIVE e AS (SELECT DISTINCT * FROM cart_events),
co AS (SELECT cart_id, min((ts, event_id)) AS c FROM e WHERE action = 'checkout' GROUP BY cart_id),
k AS (SELECT e.*, row_number() OVER (PARTITION BY e.cart_id, e.product_id ORDER BY e.ts, e.event_id) AS i
      FROM e LEFT JOIN co USING (cart_id)
      WHERE e.action IN ('add', 'remove') AND e.product_id IS NOT NULL AND (co.c IS NULL OR (e.ts, e.event_id) < co.c)),
s AS (SELECT k.*, p.quantity AS stock FROM k LEFT JOIN products p ON p.id = k.product_id),
walk AS (
  SELECT cart_id, product_id, i, stock,
    CASE WHEN action = 'remove' OR stock IS NULL OR stock <= 0 THEN 0
         ELSE 0 + greatest(1, least(COALESCE(NULLIF(quantity, 0), 1), stock - 0)) END AS h
  FROM s WHERE i = 1
  UNION ALL
  SELECT s.cart_id, s.product_id, s.i, s.stock,
    CASE WHEN s.action = 'remove' THEN 0
         WHEN s.stock IS NULL OR s.stock <= 0 OR w.h >= s.stock THEN w.h
         ELSE w.h + greatest(1, least(COALESCE(NULLIF(s.quantity, 0), 1), s.stock - w.h)) END
  FROM walk w JOIN s ON s.cart_id = w.cart_id AND s.product_id = w.product_id AND s.i = w.i + 1),
fin AS (SELECT cart_id, product_id, arg_max(h, i) AS h FROM walk GROUP BY 1, 2),
cs AS (SELECT fin.cart_id, fin.product_id, CAST(fin.h AS INTEGER) AS quantity, co.c IS NOT NULL AS checked_out
       FROM fin LEFT JOIN co USING (cart_id) WHERE fin.h >= 1)"""

CART_STATE_SQL = CART_STATE_CTES + "\nSELECT * FROM cs"

# Pricing of cart lines in DuckDB: product discount, then bulk tier, rounding after each.
_PRICED_CTES = CART_STATE_CTES + """,
pl AS (SELECT cs.cart_id, cs.product_id, cs.quantity, CAST(p.selling_price AS DECIMAL(18,2)) AS sp,
              CAST(p.cost_price AS DECIMAL(18,2)) AS cp,
              CASE WHEN CAST(p.discount AS DECIMAL(5,2)) > 0 THEN CAST(p.discount AS DECIMAL(5,2))
                   ELSE CAST(0 AS DECIMAL(5,2)) END AS d,
              CASE WHEN cs.quantity >= 20 THEN 15 WHEN cs.quantity >= 10 THEN 10 WHEN cs.quantity >= 5 THEN 5 ELSE 0 END AS b
       FROM cs JOIN products p ON p.id = cs.product_id),
pp AS (SELECT *, CASE WHEN d > 0 THEN CAST(round(sp * (100 - d) * 0.01, 2) AS DECIMAL(18,2)) ELSE sp END AS p1 FROM pl),
pr AS (SELECT *, CASE WHEN b > 0 THEN CAST(round(p1 * (100 - b) * 0.01, 2) AS DECIMAL(18,2)) ELSE p1 END AS up FROM pp)"""

BULK_TIERS_SQL = CART_STATE_CTES + """
SELECT cart_id, product_id, quantity,
  CAST(CASE WHEN quantity >= 20 THEN 15 WHEN quantity >= 10 THEN 10 WHEN quantity >= 5 THEN 5 ELSE 0 END AS INTEGER) AS bulk_discount,
  CAST(CASE WHEN quantity < 5 THEN 5 WHEN quantity < 10 THEN 10 WHEN quantity < 20 THEN 20 END AS INTEGER) AS next_threshold,
  CAST(CASE WHEN quantity < 5 THEN 5 WHEN quantity < 10 THEN 10 WHEN quantity < 20 THEN 15 END AS INTEGER) AS next_pct
FROM cs
"""

PRICE_LINES_SQL = _PRICED_CTES + """
SELECT cart_id, product_id, quantity, d AS product_discount, CAST(b AS INTEGER) AS bulk_discount, up AS unit_price,
       CAST(up * quantity AS DECIMAL(18,2)) AS total, CAST((up - cp) * quantity AS DECIMAL(18,2)) AS profit
FROM pr
"""

CART_TOTALS_SQL = _PRICED_CTES + """,
ct AS (SELECT cart_id, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(up * quantity) AS DECIMAL(18,2)) AS total
       FROM pr GROUP BY cart_id)
SELECT cart_id, units, total, total >= 999 AS free_shipping,
       CAST(greatest(0, 999 - total) AS DECIMAL(18,2)) AS amount_needed,
       least(1.0, CAST(total AS DOUBLE) / 999.0) AS progress, total > 0 AS payable
FROM ct
"""

# Booking checked-out carts against shared stock, carts served in (ts, cart_id) order.
_BOOKED_CTES = CART_STATE_CTES + """,
fc AS (SELECT cart_id, arg_min(ts, (ts, event_id)) AS cts, arg_min(eta_minutes, (ts, event_id)) AS eta,
              arg_min(payment_method, (ts, event_id)) AS pm, arg_min(customer_id, (ts, event_id)) AS cust
       FROM e WHERE action = 'checkout' GROUP BY cart_id),
dm AS (SELECT cs.cart_id, cs.product_id, cs.quantity AS held, fc.cts, fc.eta, fc.pm, fc.cust,
              greatest(p.quantity, 0) AS stock, CAST(p.selling_price AS DECIMAL(18,2)) AS sp,
              CAST(p.cost_price AS DECIMAL(18,2)) AS cp,
              CASE WHEN CAST(p.discount AS DECIMAL(5,2)) > 0 THEN CAST(p.discount AS DECIMAL(5,2))
                   ELSE CAST(0 AS DECIMAL(5,2)) END AS d
       FROM cs JOIN fc USING (cart_id) JOIN products p ON p.id = cs.product_id WHERE cs.checked_out),
rn AS (SELECT *, SUM(held) OVER (PARTITION BY product_id ORDER BY cts, cart_id ROWS UNBOUNDED PRECEDING) AS c FROM dm),
bk AS (SELECT *, least(c, stock) - least(c - held, stock) AS q FROM rn),
bq AS (SELECT *, CASE WHEN q >= 20 THEN 15 WHEN q >= 10 THEN 10 WHEN q >= 5 THEN 5 ELSE 0 END AS b,
              CASE WHEN d > 0 THEN CAST(round(sp * (100 - d) * 0.01, 2) AS DECIMAL(18,2)) ELSE sp END AS p1
       FROM bk WHERE q > 0),
bu AS (SELECT *, CASE WHEN b > 0 THEN CAST(round(p1 * (100 - b) * 0.01, 2) AS DECIMAL(18,2)) ELSE p1 END AS up FROM bq)"""

BOOK_CHECKOUTS_SQL = _BOOKED_CTES + """
SELECT cart_id, product_id, CAST(q AS INTEGER) AS quantity, up AS unit_price, CAST(up * q AS DECIMAL(18,2)) AS total,
       CAST((up - cp) * q AS DECIMAL(18,2)) AS profit, cts AS ts, cts + eta * INTERVAL 1 MINUTE AS delivery_date,
       COALESCE(cust, 'GUEST') AS customer_id, pm AS payment_method, 'ORD-K' || CAST(cart_id AS VARCHAR) AS confirmation_no
FROM bu
"""

CHECKOUT_RECEIPTS_SQL = _BOOKED_CTES + """,
per AS (SELECT cart_id, SUM(q) AS units, SUM(CAST(up * q AS DECIMAL(18,2))) AS paid, bool_or(d > 0 OR q >= 5) AS disc
        FROM bu GROUP BY cart_id)
SELECT fc.cart_id, CAST(COALESCE(per.units, 0) AS BIGINT) AS units, CAST(COALESCE(per.paid, 0) AS DECIMAL(18,2)) AS paid,
       COALESCE(per.disc, false) AS discounted, fc.cts + fc.eta * INTERVAL 1 MINUTE AS delivery_date,
       CASE WHEN COALESCE(per.units, 0) > 0 THEN 'ok' ELSE 'failed' END AS status
FROM fc LEFT JOIN per USING (cart_id)
"""


def bulk_tiers(cart_lines: DataFrame, tiers=S.BULK_TIERS) -> DataFrame:
    """Each cart line's bulk tier and the next tier's threshold and percent."""
    q = F.col("quantity")
    threshold, pct = next_tier(q, tiers)
    return cart_lines.select(
        "cart_id", "product_id", "quantity",
        bulk_percent(q, tiers).alias("bulk_discount"),
        threshold.alias("next_threshold"),
        pct.alias("next_pct"),
    )


def price_lines(cart_lines: DataFrame, products: DataFrame, tiers=S.BULK_TIERS) -> DataFrame:
    """Price held quantities: product discount, then bulk discount, rounding after each."""
    p = products.select(
        F.col("id").alias("product_id"), "selling_price", "cost_price", F.col("discount").alias("__d")
    )
    j = cart_lines.join(p, "product_id", "inner")
    q = F.col("quantity")
    price = unit_price(F.col("selling_price"), F.col("__d"), q, tiers)
    return j.select(
        "cart_id", "product_id", "quantity",
        percent("__d").alias("product_discount"),
        bulk_percent(q, tiers).alias("bulk_discount"),
        price.alias("unit_price"),
        (price * q).cast(MONEY_TYPE).alias("total"),
        ((price - money("cost_price")) * q).cast(MONEY_TYPE).alias("profit"),
    )


def price_quotes(cart_events: DataFrame, products: DataFrame, tiers=S.BULK_TIERS) -> DataFrame:
    """Preview totals with both discounts and a single rounding at the end.

    Works in whole hundredths: price in cents times ``100 - d`` (in
    hundredths of a percent) times ``100 - b`` times units, so the one
    half-up rounding to cents is exact.
    """
    adds = _events(cart_events).where(F.col("action") == "add")
    p = products.select(F.col("id").alias("product_id"), "selling_price", F.col("discount").alias("__d"))
    j = adds.join(p, "product_id", "inner")
    q = F.when(F.col("quantity").isNull() | (F.col("quantity") == 0), F.lit(1)).otherwise(F.col("quantity"))
    b = bulk_percent(q, tiers)
    d = percent("__d")
    cents = (money("selling_price") * 100).cast("decimal(38,0)")
    d_factor = F.when(d > 0, (F.lit(100) - d) * 100).otherwise(F.lit(10000)).cast("decimal(38,0)")
    b_factor = F.when(b > 0, F.lit(100) - b).otherwise(F.lit(100)).cast("decimal(38,0)")
    numerator = (cents * d_factor).cast("decimal(38,0)") * b_factor
    numerator = numerator.cast("decimal(38,0)") * q.cast("decimal(38,0)")
    quote = (ratio_half_up(numerator, F.lit(1_000_000)) / 100).cast(MONEY_TYPE)
    return j.select("event_id", "product_id", q.cast("int").alias("quantity"), b.alias("bulk_discount"), quote.alias("quote"))


PRICE_QUOTES_SQL = """
WITH a AS (SELECT DISTINCT event_id, product_id, quantity FROM cart_events WHERE action = 'add'),
j AS (SELECT a.event_id, a.product_id, CASE WHEN a.quantity IS NULL OR a.quantity = 0 THEN 1 ELSE a.quantity END AS q,
             CAST(p.selling_price AS DECIMAL(18,2)) AS sp, COALESCE(CAST(p.discount AS DECIMAL(5,2)), 0) AS d
      FROM a JOIN products p ON p.id = a.product_id),
k AS (SELECT *, CASE WHEN q >= 20 THEN 15 WHEN q >= 10 THEN 10 WHEN q >= 5 THEN 5 ELSE 0 END AS b FROM j),
n AS (SELECT *, CAST(sp * 100 AS HUGEINT) * CAST(CASE WHEN d > 0 THEN (100 - d) * 100 ELSE 10000 END AS HUGEINT)
             * (100 - b) * q AS num FROM k)
SELECT event_id, product_id, CAST(q AS INTEGER) AS quantity, CAST(b AS INTEGER) AS bulk_discount,
  CAST(sign(num) * ((abs(num) * 2 + 1000000) // 2000000) / 100 AS DECIMAL(18,2)) AS quote
FROM n
"""


def cart_totals(priced_lines: DataFrame, free_shipping_min: int = S.FREE_SHIPPING_MIN) -> DataFrame:
    """Per cart: units, total, free shipping, amount still needed, progress."""
    per = priced_lines.groupBy("cart_id").agg(
        F.sum("quantity").cast("long").alias("units"), money_sum("total").alias("total")
    )
    t = F.col("total")
    threshold = F.lit(free_shipping_min).cast(MONEY_TYPE)
    return per.select(
        "cart_id", "units", "total",
        (t >= threshold).alias("free_shipping"),
        F.greatest(F.lit(0).cast(MONEY_TYPE), threshold - t).cast(MONEY_TYPE).alias("amount_needed"),
        F.least(F.lit(1.0), t.cast("double") / F.lit(float(free_shipping_min))).alias("progress"),
        (t > 0).alias("payable"),
    )


# ---------------------------------------------------------------- booking


def serve_in_order(demand: DataFrame, order: list[Column], wanted: str, stock: str, bucket: Column) -> DataFrame:
    """Add ``booked`` units per row, serving rows per product in ``order``."""
    scanned = running_sum(demand, ["product_id"], order, wanted, bucket, out="__c")
    c = F.col("__c")
    s = F.col(stock)
    return scanned.withColumn("booked", (F.least(c, s) - F.least(c - F.col(wanted), s)).cast("int")).drop("__c")


def _opening_stock(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("product_id"),
        F.greatest(F.col("quantity"), F.lit(0)).alias("__stock"),
        "selling_price", "cost_price", F.col("discount").alias("__d"),
    )


def checkout_lines(cart_events: DataFrame, products: DataFrame, tiers=S.BULK_TIERS) -> DataFrame:
    """Booked lines of every checked-out cart, carts served in (ts, cart_id) order."""
    held = cart_state(cart_events, products).where(F.col("checked_out"))
    first = first_checkouts(cart_events)
    demand = held.join(first, "cart_id", "inner").join(_opening_stock(products), "product_id", "inner")
    served = serve_in_order(
        demand,
        order=[F.col("checkout_ts"), F.col("cart_id")],
        wanted="quantity",
        stock="__stock",
        bucket=utc_floor(F.col("checkout_ts"), 3600),
    ).where(F.col("booked") > 0)
    q = F.col("booked")
    price = unit_price(F.col("selling_price"), F.col("__d"), q, tiers)
    return served.select(
        "cart_id", "product_id",
        q.alias("quantity"),
        price.alias("unit_price"),
        (price * q).cast(MONEY_TYPE).alias("total"),
        ((price - money("cost_price")) * q).cast(MONEY_TYPE).alias("profit"),
        F.col("checkout_ts").alias("ts"),
        F.timestamp_add("MINUTE", F.col("eta_minutes"), F.col("checkout_ts")).alias("delivery_date"),
        F.coalesce(F.col("customer_id"), F.lit("GUEST")).alias("customer_id"),
        "payment_method",
        F.concat(F.lit("ORD-K"), F.col("cart_id").cast("string")).alias("confirmation_no"),
        (percent("__d") > 0).alias("__had_discount"),
    )


def book_checkouts(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    return checkout_lines(cart_events, products).drop("__had_discount")


def checkout_receipts(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Per checked-out cart: units and amount booked, discount flag, promise, status."""
    lines = checkout_lines(cart_events, products)
    per = lines.groupBy("cart_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        money_sum("total").alias("paid"),
        F.bool_or(F.col("__had_discount") | (F.col("quantity") >= S.BULK_TIERS[0][0])).alias("discounted"),
    )
    first = first_checkouts(cart_events)
    j = first.join(per, "cart_id", "left")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    return j.select(
        "cart_id",
        units.alias("units"),
        F.coalesce(F.col("paid"), F.lit(0).cast(MONEY_TYPE)).alias("paid"),
        F.coalesce(F.col("discounted"), F.lit(False)).alias("discounted"),
        F.timestamp_add("MINUTE", F.col("eta_minutes"), F.col("checkout_ts")).alias("delivery_date"),
        F.when(units > 0, "ok").otherwise("failed").alias("status"),
    )


def failed_checkouts(cart_events: DataFrame, booked: DataFrame) -> DataFrame:
    """Checked-out carts without a line in ``booked``: ``cart_id`` and ``checkout_ts``."""
    return first_checkouts(cart_events).join(booked.select("cart_id"), "cart_id", "left_anti").select("cart_id", "checkout_ts")


def order_lines_from_checkouts(booked: DataFrame, products: DataFrame) -> DataFrame:
    """Booked checkout lines as manual sales lines of the order-line table."""
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category", "cost_price")
    j = booked.join(names, "product_id", "left")
    return j.select(
        F.concat_ws("-", F.col("cart_id").cast("string"), F.col("product_id")).alias("order_id"),
        "product_id", "product_name", "category", "quantity", "unit_price",
        money("cost_price").alias("unit_cost"), "total", "profit",
        F.lit(False).alias("is_return"), F.lit(True).alias("manual"), "ts", "customer_id",
        "delivery_date", "confirmation_no", "payment_method",
    )


def sale_requests(order_lines: DataFrame) -> DataFrame:
    """Single-product purchase requests: the distinct non-manual sales lines."""
    # Copies are equal, so the filter may come first and reaches the scan.
    asked = order_lines.where(~F.col("is_return") & ~F.col("manual") & F.col("product_id").isNotNull())
    return distinct_lines(asked, "product_id", "customer_id", "quantity", "ts").withColumnRenamed("order_id", "request_id")


def book_sales(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Book purchase requests in (ts, request_id) order against shared stock."""
    demand = requests.join(_opening_stock(products), "product_id", "inner").withColumn(
        "__want", F.greatest(F.col("quantity"), F.lit(0))
    )
    served = serve_in_order(
        demand,
        order=[F.col("ts"), F.col("request_id")],
        wanted="__want",
        stock="__stock",
        bucket=utc_floor(F.col("ts"), 3600),
    ).where(F.col("booked") > 0)
    q = F.col("booked")
    price = unit_price(F.col("selling_price"), F.col("__d"), None)
    return served.select(
        "request_id", "product_id",
        F.coalesce(F.col("customer_id"), F.lit("GUEST")).alias("customer_id"),
        q.alias("quantity"),
        price.alias("unit_price"),
        (price * q).cast(MONEY_TYPE).alias("total"),
        ((price - money("cost_price")) * q).cast(MONEY_TYPE).alias("profit"),
        "ts",
    )


BOOK_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT order_id AS request_id, product_id, customer_id, quantity, ts FROM l
      WHERE NOT is_return AND NOT manual AND product_id IS NOT NULL),
j AS (SELECT r.*, greatest(p.quantity, 0) AS stock, CAST(p.selling_price AS DECIMAL(18,2)) AS sp,
             CAST(p.cost_price AS DECIMAL(18,2)) AS cp, COALESCE(CAST(p.discount AS DECIMAL(5,2)), 0) AS d,
             greatest(r.quantity, 0) AS want
      FROM r JOIN products p ON p.id = r.product_id),
c AS (SELECT *, SUM(want) OVER (PARTITION BY product_id ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS cum FROM j),
b AS (SELECT *, least(cum, stock) - least(cum - want, stock) AS booked,
             CASE WHEN d > 0 THEN CAST(round(sp * (100 - d) * 0.01, 2) AS DECIMAL(18,2)) ELSE sp END AS up FROM c)
SELECT request_id, product_id, COALESCE(customer_id, 'GUEST') AS customer_id, CAST(booked AS INTEGER) AS quantity,
  up AS unit_price, CAST(up * booked AS DECIMAL(18,2)) AS total, CAST((up - cp) * booked AS DECIMAL(18,2)) AS profit, ts
FROM b WHERE booked > 0
"""
