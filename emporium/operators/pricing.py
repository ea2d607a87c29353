"""Catalogue pricing: admin edits, price nudges and flash sales."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium import settings as S
from emporium.functions.folds import fold_by_key, fold_in_parts
from emporium.functions.money import MONEY_TYPE, money, money_sum
from emporium.functions.scan import last_known, running_max
from emporium.functions.timecols import MICROS_PER_MINUTE, utc_hour_index
from emporium.operators.catalog import PRODUCT_COLUMNS
from emporium.operators.price_history import STEPS_PER_PART, cents, walk_prices
from emporium.sources.tables import distinct_lines

EDITABLE = ("selling_price", "cost_price", "discount", "quantity", "flash_sale")


def product_updates(products: DataFrame, product_edits: DataFrame) -> DataFrame:
    """New catalogue snapshot: per field, the value of the latest edit that sets it.

    ``max_by(value, edit_id)`` over non-null values is an ordinary partial
    aggregate per product, so a product edited very often is no hot spot.
    """
    latest = product_edits.groupBy(F.col("product_id").alias("id")).agg(
        *[
            F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("edit_id"))).alias(f"__new_{f}")
            for f in EDITABLE
        ]
    )
    j = products.join(latest, "id", "left")
    cols = [
        F.coalesce(F.col(f"__new_{c}"), F.col(c)).cast(products.schema[c].dataType).alias(c) if c in EDITABLE else F.col(c)
        for c in PRODUCT_COLUMNS
    ]
    return j.select(*cols)


PRODUCT_UPDATES_SQL = """
WITH e AS (SELECT product_id AS id,
  arg_max(selling_price, edit_id) FILTER (WHERE selling_price IS NOT NULL) AS sp,
  arg_max(cost_price, edit_id) FILTER (WHERE cost_price IS NOT NULL) AS cp,
  arg_max(discount, edit_id) FILTER (WHERE discount IS NOT NULL) AS d,
  arg_max(quantity, edit_id) FILTER (WHERE quantity IS NOT NULL) AS q,
  arg_max(flash_sale, edit_id) FILTER (WHERE flash_sale IS NOT NULL) AS f
  FROM product_edits GROUP BY 1)
SELECT p.id, p.name, p.brand, p.category, COALESCE(e.cp, p.cost_price) AS cost_price,
  COALESCE(e.sp, p.selling_price) AS selling_price, COALESCE(e.d, p.discount) AS discount,
  COALESCE(e.q, p.quantity) AS quantity, p.rating, p.image, COALESCE(e.f, p.flash_sale) AS flash_sale, p.trending
FROM products p LEFT JOIN e USING (id)
"""

# ---------------------------------------------------------------- price nudges


def price_adjust(products: DataFrame, price_nudges: DataFrame, steps_per_part: int = STEPS_PER_PART) -> DataFrame:
    """Apply fractional nudges in ``nudge_id`` order, rounding and flooring each step.

    A product with more than ``steps_per_part`` nudges spreads over several tasks.
    """
    floor = F.round(money("cost_price") * F.lit(S.PRICE_FLOOR_MARKUP).cast("decimal(3,2)"), 2)
    start = products.select("id", cents(money("selling_price")).alias("opening"), cents(floor).alias("floor"))
    nudges = price_nudges.select(
        F.col("product_id").alias("id"), "nudge_id", F.lit(None).cast("long").alias("fixed"),
        (F.col("pct_change").cast("decimal(6,4)") * 10_000).cast("long").alias("change"),
    )
    steps = fold_in_parts(
        nudges.join(start, "id"), "id", ["nudge_id"], "opening", "price", walk_prices, steps_per_part, F.floor(F.col("nudge_id") / 10_000)
    )
    last = steps.groupBy("id").agg(F.max_by("price", "nudge_id").alias("price"), F.count("*").alias("nudges"))
    return last.select("id", (F.col("price").cast("decimal(20,0)") / 100).cast(MONEY_TYPE).alias("selling_price"), "nudges")


def with_prices(products: DataFrame, adjusted: DataFrame) -> DataFrame:
    """The catalogue with nudged selling prices swapped in (others unchanged)."""
    new = adjusted.select("id", F.col("selling_price").alias("__new"))
    j = products.join(new, "id", "left")
    return j.select(*[
        F.coalesce(F.col("__new").cast("double"), F.col(c)).alias(c) if c == "selling_price" else F.col(c)
        for c in PRODUCT_COLUMNS
    ])


PRICE_ADJUST_SQL = """
WITH RECURSIVE n AS (
  SELECT n.product_id AS id, CAST(n.pct_change AS DECIMAL(6,4)) AS pct,
         row_number() OVER (PARTITION BY n.product_id ORDER BY n.nudge_id) AS i
  FROM price_nudges n WHERE n.product_id IN (SELECT id FROM products)),
walk AS (
  SELECT n.id, n.i, greatest(round(CAST(p.selling_price AS DECIMAL(18,2)) * (1 + n.pct), 0),
                             round(CAST(p.cost_price AS DECIMAL(18,2)) * 1.02, 2)) AS price,
         round(CAST(p.cost_price AS DECIMAL(18,2)) * 1.02, 2) AS fl
  FROM n JOIN products p ON p.id = n.id WHERE n.i = 1
  UNION ALL
  SELECT n.id, n.i, greatest(round(w.price * (1 + n.pct), 0), w.fl), w.fl
  FROM walk w JOIN n ON n.id = w.id AND n.i = w.i + 1)
SELECT id, CAST(arg_max(price, i) AS DECIMAL(18,2)) AS selling_price, CAST(max(i) AS BIGINT) AS nudges FROM walk GROUP BY id
"""

# ---------------------------------------------------------------- flash sales


def _accept_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk the sorted starts of each run; accept one unless an accepted sale is still running."""
    current = None
    running_until = None
    for pdf in batches:
        keep = []
        for run, start_us, end_us in zip(pdf["run"], pdf["start_us"], pdf["end_us"]):
            if run != current:
                current, running_until = run, None
            if running_until is None or start_us >= running_until:
                keep.append(True)
                running_until = end_us if running_until is None else max(running_until, end_us)
            else:
                keep.append(False)
        yield pdf.loc[keep, ["product_id", "start_id", "start_us", "end_us"]]


def flash_sale_status(flash_starts: DataFrame, tick_minutes: int = S.TICK_MINUTES) -> DataFrame:
    """The sales actually run: starts during a running sale of the product are ignored.

    A start after the latest end that any earlier start could have does not
    depend on them. It opens a new run, and runs are walked side by side, so a
    product that is often on sale spreads over many tasks.
    """
    starts = flash_starts.where(F.col("duration_ticks").isNotNull()).select(
        "product_id", "start_id",
        F.unix_micros("ts").alias("start_us"),
        (F.unix_micros("ts") + F.col("duration_ticks").cast("long") * (tick_minutes * MICROS_PER_MINUTE)).alias("end_us"),
    )
    order, hour = [F.col("start_us"), F.col("start_id")], F.floor(F.col("start_us") / 3_600_000_000)
    ends = running_max(starts, ["product_id"], order, "end_us", hour, "__end")
    first = F.when(F.col("__end").isNull() | (F.col("start_us") >= F.col("__end")), F.concat_ws(" ", "start_id", "product_id"))
    runs = last_known(ends.withColumn("run", first).drop("__end"), ["product_id"], order, ["run"], hour)
    accepted = fold_by_key(
        runs, "run", ["start_us", "start_id"], _accept_starts,
        "product_id string, start_id long, start_us long, end_us long",
    )
    return accepted.select(
        "product_id", "start_id",
        F.timestamp_micros("start_us").alias("start_ts"),
        F.timestamp_micros("end_us").alias("end_ts"),
    )


FLASH_SALE_CTES = """
WITH RECURSIVE s AS (
  SELECT product_id, start_id, ts, ts + duration_ticks * INTERVAL 6 MINUTE AS te,
         row_number() OVER (PARTITION BY product_id ORDER BY ts, start_id) AS i
  FROM flash_starts WHERE duration_ticks IS NOT NULL),
walk AS (
  SELECT product_id, i, start_id, ts, te, true AS ok, te AS until FROM s WHERE i = 1
  UNION ALL
  SELECT s.product_id, s.i, s.start_id, s.ts, s.te, s.ts >= w.until,
         CASE WHEN s.ts >= w.until THEN greatest(w.until, s.te) ELSE w.until END
  FROM walk w JOIN s ON s.product_id = w.product_id AND s.i = w.i + 1),
acc AS (SELECT product_id, start_id, ts AS start_ts, te AS end_ts FROM walk WHERE ok)"""

FLASH_SALE_STATUS_SQL = FLASH_SALE_CTES + "\nSELECT * FROM acc"

FLASH_SALE_CHECKS_SQL = FLASH_SALE_CTES + """,
l AS (SELECT DISTINCT * FROM order_lines WHERE NOT is_return AND product_id IS NOT NULL)
SELECT l.order_id, l.product_id, a.start_id IS NOT NULL AS on_sale, a.start_id,
  CASE WHEN a.start_id IS NOT NULL THEN CAST(floor((epoch_us(a.end_ts) - epoch_us(l.ts)) / 1000000) AS BIGINT) END
    AS remaining_seconds
FROM l LEFT JOIN acc a ON a.product_id = l.product_id AND a.start_ts <= l.ts AND l.ts < a.end_ts
"""


def flash_sale_checks(order_lines: DataFrame, accepted_sales: DataFrame) -> DataFrame:
    """Whether each sales line's product was on flash sale at the sale time.

    A range join made an equi join: every accepted sale is listed under each
    hour it overlaps, and lines join on (product, hour) before the range
    test. Accepted sales of a product never overlap, so a line meets at most
    a handful of candidates and matches at most one.
    """
    lines = distinct_lines(order_lines, "product_id", "ts", "is_return").where(
        ~F.col("is_return") & F.col("product_id").isNotNull()
    ).withColumn("__hour", utc_hour_index(F.col("ts")))
    sales = accepted_sales.where(F.col("end_ts") > F.col("start_ts")).select(
        F.col("product_id").alias("__pid"), "start_id", "start_ts", "end_ts",
        F.explode(
            F.sequence(utc_hour_index(F.col("start_ts")), utc_hour_index(F.timestamp_micros(F.unix_micros("end_ts") - 1)))
        ).alias("__shour"),
    )
    cond = (
        (lines["product_id"] == sales["__pid"])
        & (lines["__hour"] == sales["__shour"])
        & (sales["start_ts"] <= lines["ts"])
        & (lines["ts"] < sales["end_ts"])
    )
    j = lines.join(sales, cond, "left")
    remaining = F.floor((F.unix_micros("end_ts") - F.unix_micros(lines["ts"])) / F.lit(1_000_000)).cast("long")
    return j.select(
        "order_id", "product_id",
        F.col("start_id").isNotNull().alias("on_sale"),
        "start_id",
        F.when(F.col("start_id").isNotNull(), remaining).alias("remaining_seconds"),
    )


def flash_sale_board(products: DataFrame, flash_starts: DataFrame, as_of=None) -> DataFrame:
    """Per product, whether it is on flash sale at ``as_of`` and how long the sale still runs.

    ``as_of`` defaults to the latest start. Until a product's first timed sale
    the catalogue's flag counts.
    """
    timed = flash_starts.where(F.col("duration_ticks").isNotNull())
    now = timed.agg(F.max("ts")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    begun = flash_sale_status(flash_starts).where(F.col("start_ts") <= now)
    running = F.when(F.col("end_ts") > now, F.struct("start_id", "end_ts"))
    left = F.floor((F.unix_micros("end_ts") - F.unix_micros(now)) / F.lit(1_000_000)).cast("long")
    begun = begun.select("product_id", running.alias("sale"), F.when(F.col("end_ts") > now, left).alias("remaining_seconds"))
    latest = begun.groupBy("product_id").agg(F.max("sale").alias("sale"), F.max("remaining_seconds").alias("remaining_seconds"))
    j = products.select("id", "flash_sale").join(latest, F.col("id") == F.col("product_id"), "left")
    return j.select(
        "id",
        F.when(F.col("product_id").isNull(), F.col("flash_sale")).otherwise(F.col("sale").isNotNull()).alias("on_sale"),
        F.col("sale.start_id").alias("start_id"), F.col("sale.end_ts").alias("end_ts"), "remaining_seconds",
    )


FLASH_SALE_BOARD_SQL = FLASH_SALE_CTES + """,
n AS (SELECT MAX(ts) AS t FROM flash_starts WHERE duration_ticks IS NOT NULL),
b AS (SELECT product_id, MAX(CASE WHEN end_ts > t THEN start_id END) AS start_id, MAX(CASE WHEN end_ts > t THEN end_ts END) AS end_ts
      FROM acc CROSS JOIN n WHERE start_ts <= t GROUP BY product_id)
SELECT p.id, CASE WHEN b.product_id IS NULL THEN p.flash_sale ELSE b.end_ts IS NOT NULL END AS on_sale, b.start_id, b.end_ts,
  CAST(floor((epoch_us(b.end_ts) - epoch_us(t)) / 1000000) AS BIGINT) AS remaining_seconds
FROM products p CROSS JOIN n LEFT JOIN b ON b.product_id = p.id
"""


def flash_sale_uplift(order_lines: DataFrame, accepted_sales: DataFrame) -> DataFrame:
    """Per product, sales lines, units and revenue inside and outside its flash sales.

    ``sale_hours`` is the total length of the product's accepted sales, so
    revenue per sale hour can be set against the rest of the period.
    """
    checks = flash_sale_checks(order_lines, accepted_sales).select("order_id", "on_sale")
    lines = distinct_lines(order_lines, "product_id", "quantity", "total", "is_return").where(
        ~F.col("is_return") & F.col("product_id").isNotNull()
    )
    j = lines.join(checks, "order_id", "inner")

    def part(flag, name: str):
        cond = F.col("on_sale") == F.lit(flag)
        return [
            F.count_if(cond).cast("long").alias(f"{name}_lines"),
            F.coalesce(F.sum(F.when(cond, F.col("quantity"))), F.lit(0)).cast("long").alias(f"{name}_units"),
            money_sum(F.when(cond, money("total"))).alias(f"{name}_revenue"),
        ]

    per = j.groupBy("product_id").agg(*part(True, "sale"), *part(False, "other"))
    hours = accepted_sales.groupBy("product_id").agg(
        (F.sum(F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(3_600_000_000)).alias("sale_hours")
    )
    return per.join(hours, "product_id", "left").select(
        "product_id", "sale_lines", "sale_units", "sale_revenue", "other_lines", "other_units", "other_revenue",
        F.coalesce(F.col("sale_hours"), F.lit(0.0)).cast("double").alias("sale_hours"),
    )
