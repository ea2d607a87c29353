"""The store's activity feed: the latest events of five kinds, newest first."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium import settings as S
from emporium.functions.timecols import MICROS_PER_MINUTE, hhmm, tick_index, tick_start
from emporium.sources.tables import distinct_lines

FEED_COLUMNS = ["ts", "kind", "ref", "product_id", "units"]


def feed_begin(order_lines: DataFrame, keep: int = 12, origin: datetime = S.ORIGIN) -> Column:
    """A time before which no event can be among the ``keep`` newest.

    The newest ticks with sales alone give that many events. With fewer such
    ticks it lies before everything.
    """
    sales = order_lines.where(~F.col("is_return") & ~F.col("manual"))
    newest = sales.select(tick_index(F.col("ts"), origin).alias("tick")).distinct().orderBy(F.desc("tick")).limit(keep)
    oldest = newest.agg(F.when(F.count("*") == keep, tick_start(F.min("tick"), origin)).alias("ts"))
    return F.coalesce(oldest.scalar(), F.lit("0001-01-01").cast("timestamp"))


def activity_events(
    order_lines: DataFrame, restocks: DataFrame, accepted_sales: DataFrame, origin: datetime = S.ORIGIN
) -> DataFrame:
    """All feed events: sales per tick, returns, checkout lines, restocks, flash starts."""
    lines = distinct_lines(order_lines, "product_id", "quantity", "is_return", "manual", "ts")
    sales = lines.where(~F.col("is_return"))
    per_tick = (
        sales.where(~F.col("manual"))
        .groupBy(tick_index(F.col("ts"), origin).alias("tick"))
        .agg(F.count("*").cast("int").alias("units"))
        .select(
            tick_start(F.col("tick") + 1, origin).alias("ts"),
            F.lit("orders").alias("kind"),
            F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("string").alias("product_id"),
            "units",
        )
    )

    def line_events(df: DataFrame, kind: str) -> DataFrame:
        return df.select("ts", F.lit(kind).alias("kind"), F.col("order_id").alias("ref"), "product_id",
                         F.col("quantity").cast("int").alias("units"))

    returns = line_events(lines.where(F.col("is_return")), "return")
    checkout_lines = line_events(sales.where(F.col("manual")), "checkout_line")
    restock_events = restocks.select(
        "ts", F.lit("restock").alias("kind"), F.col("restock_id").cast("string").alias("ref"), "product_id",
        F.col("units").cast("int").alias("units"),
    )
    flash = accepted_sales.select(
        F.col("start_ts").alias("ts"), F.lit("flash_start").alias("kind"), F.col("start_id").cast("string").alias("ref"),
        "product_id",
        ((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(S.TICK_MINUTES * MICROS_PER_MINUTE)).cast("int").alias("units"),
    )
    return per_tick.unionByName(returns).unionByName(checkout_lines).unionByName(restock_events).unionByName(flash)


def activity_feed(events: DataFrame, keep: int = 12, show: int = 8) -> DataFrame:
    """The ``keep`` newest events (a distributed top-k), ``show`` of them marked shown."""
    order = [F.col("ts").desc(), F.col("kind").asc(), F.col("ref").asc()]
    top = events.orderBy(*order).limit(keep)
    w = Window.orderBy(*order)
    ranked = top.select(F.row_number().over(w).cast("int").alias("position"), *FEED_COLUMNS)
    return ranked.select(
        "position", *FEED_COLUMNS, hhmm(F.col("ts")).alias("time_label"), (F.col("position") <= show).alias("shown")
    )


def _feed_sql() -> str:
    from emporium.operators.pricing import FLASH_SALE_CTES

    return FLASH_SALE_CTES + """,
l AS (SELECT DISTINCT * FROM order_lines),
ticks AS (SELECT floor(floor((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00')) / 60000000) / 6) AS t
          FROM l WHERE NOT is_return AND NOT manual),
ev AS (
  SELECT TIMESTAMPTZ '2026-10-01 00:00:00+00' + CAST((t + 1) * 6 AS BIGINT) * INTERVAL 1 MINUTE AS ts, 'orders' AS kind,
         CAST(NULL AS VARCHAR) AS ref, CAST(NULL AS VARCHAR) AS product_id, CAST(COUNT(*) AS INTEGER) AS units
  FROM ticks GROUP BY t
  UNION ALL SELECT ts, 'return', order_id, product_id, quantity FROM l WHERE is_return
  UNION ALL SELECT ts, 'checkout_line', order_id, product_id, quantity FROM l WHERE NOT is_return AND manual
  UNION ALL SELECT ts, 'restock', CAST(restock_id AS VARCHAR), product_id, units FROM restocks
  UNION ALL SELECT start_ts, 'flash_start', CAST(start_id AS VARCHAR), product_id,
                   CAST((epoch_us(end_ts) - epoch_us(start_ts)) // 360000000 AS INTEGER) FROM acc),
top AS (SELECT * FROM ev ORDER BY ts DESC, kind, ref NULLS FIRST LIMIT 12),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY ts DESC, kind, ref NULLS FIRST) AS INTEGER) AS position FROM top)
SELECT position, ts, kind, ref, product_id, units, strftime(timezone('UTC', ts), '%H:%M') AS time_label,
       position <= 8 AS shown
FROM r
"""


ACTIVITY_FEED_SQL = _feed_sql()
