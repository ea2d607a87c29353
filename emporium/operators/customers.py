"""Customers: lookups, search, the sales roll-up, segments and inactivity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium import settings as S
from emporium.functions.money import MONEY_TYPE, money, money_sum
from emporium.functions.rules import loyalty_points, segment
from emporium.functions.text import contains_like
from emporium.functions.timecols import ts_lit
from emporium.sources.tables import lines_of

CUSTOMER_COLUMNS = [
    "customer_id", "name", "email", "phone", "city", "segment", "joined_date",
    "total_orders", "total_spent", "last_order_ts", "loyalty_points",
]


def customer_lookup(customers: DataFrame, messages: DataFrame) -> DataFrame:
    """Customer rows of every message sender, in one semi join."""
    senders = messages.select("customer_id").where(F.col("customer_id").isNotNull())
    return customers.join(senders, "customer_id", "left_semi").select(*CUSTOMER_COLUMNS)


CUSTOMER_LOOKUP_SQL = """
SELECT * FROM customers WHERE customer_id IN (SELECT customer_id FROM messages WHERE customer_id IS NOT NULL)
"""


def customer_search(customers: DataFrame, term: str = "port", limit: int = 5) -> DataFrame:
    t = term.strip()
    rows = customers
    if t:
        lt = F.lit(t)
        rows = rows.where(
            contains_like(F.col("name"), lt) | contains_like(F.col("customer_id"), lt) | contains_like(F.col("city"), lt)
        )
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()]
    top = rows.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "name", "city", "total_spent", "segment"
    )


CUSTOMER_SEARCH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank,
       customer_id, name, city, total_spent, segment FROM (
  SELECT * FROM customers
  WHERE COALESCE(lower(name) LIKE '%port%', false) OR COALESCE(lower(customer_id) LIKE '%port%', false)
     OR COALESCE(lower(city) LIKE '%port%', false)
  ORDER BY total_spent DESC, customer_id LIMIT 5)
"""


def customer_counts(customers: DataFrame) -> DataFrame:
    return customers.agg(
        F.count("*").cast("long").alias("n_customers"),
        F.count_if(F.col("segment") == "New").cast("long").alias("n_new"),
    )


CUSTOMER_COUNTS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS n_customers, CAST(COUNT(*) FILTER (WHERE segment = 'New') AS BIGINT) AS n_new FROM customers
"""


def segment_summary(customers: DataFrame) -> DataFrame:
    per = customers.groupBy("segment").agg(
        F.count("*").cast("long").alias("customers"), money_sum(money("total_spent")).alias("spend")
    )
    # One row per segment value: a small result ranked in one partition.
    w = Window.orderBy(F.col("spend").desc(), F.col("segment").asc())
    return per.select("segment", "customers", "spend", F.row_number().over(w).cast("int").alias("rank"))


SEGMENT_SUMMARY_SQL = """
WITH s AS (SELECT segment, COUNT(*) AS customers, SUM(CAST(total_spent AS DECIMAL(18,2))) AS spend FROM customers GROUP BY segment)
SELECT segment, CAST(customers AS BIGINT) AS customers, CAST(spend AS DECIMAL(18,2)) AS spend,
       CAST(row_number() OVER (ORDER BY spend DESC, segment) AS INTEGER) AS rank FROM s
"""


def top_customers(customers: DataFrame, limit: int = 5) -> DataFrame:
    rows = customers.where(F.col("total_orders") > 0)
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()]
    top = rows.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id", "name", "total_spent", "total_orders", "segment",
    )


TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank,
       customer_id, name, total_spent, total_orders, segment
FROM (SELECT * FROM customers WHERE total_orders > 0 ORDER BY total_spent DESC, customer_id LIMIT 5)
"""

# ---------------------------------------------------------------- roll-up


def sales_by_customer(order_lines: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per customer: sales lines, their total and the latest sale time.

    Aggregates partially before the shuffle, so a customer with a huge share
    of the lines costs no more than any other.
    """
    lines = lines_of(order_lines, "customer_id", "is_return", "total", "ts", deduplicated=deduplicated).where(
        ~F.col("is_return") & F.col("customer_id").isNotNull()
    )
    return lines.groupBy("customer_id").agg(
        F.count("*").cast("long").alias("n"),
        money_sum(money("total")).alias("s"),
        F.max("ts").alias("t"),
    )


def apply_sales(customers: DataFrame, per_customer: DataFrame) -> DataFrame:
    """Add per-customer sales to a snapshot and recompute segment and points.

    ``per_customer`` has ``customer_id, n, s, t``. Customers without sales
    keep every stored value, stale segment included; unknown ids are dropped.
    """
    joined = customers.join(per_customer, "customer_id", "left")
    has = F.coalesce(F.col("n"), F.lit(0)) > 0
    orders = (F.col("total_orders") + F.col("n")).cast("int")
    spent = (money("total_spent") + F.col("s")).cast(MONEY_TYPE)
    return joined.select(
        "customer_id", "name", "email", "phone", "city",
        F.when(has, segment(orders, spent)).otherwise(F.col("segment")).alias("segment"),
        "joined_date",
        F.when(has, orders).otherwise(F.col("total_orders")).alias("total_orders"),
        F.when(has, spent).otherwise(money("total_spent")).alias("total_spent"),
        F.when(has, F.greatest(F.col("t"), F.col("last_order_ts"))).otherwise(F.col("last_order_ts")).alias("last_order_ts"),
        F.when(has, loyalty_points(spent)).otherwise(F.col("loyalty_points")).alias("loyalty_points"),
    )


def customer_rollup(customers: DataFrame, order_lines: DataFrame, deduplicated: bool = False) -> DataFrame:
    return apply_sales(customers, sales_by_customer(order_lines, deduplicated))


def _rollup_sql(line_filter: str = "") -> str:
    """DuckDB CTEs ending in ``r0``, the rolled-up customers."""
    return f"""
WITH l AS (SELECT DISTINCT * FROM order_lines {line_filter}),
a AS (SELECT customer_id, COUNT(*) AS n, SUM(CAST(total AS DECIMAL(18,2))) AS s, MAX(ts) AS t
      FROM l WHERE NOT is_return AND customer_id IS NOT NULL GROUP BY customer_id),
j AS (SELECT c.*, a.n, a.s, a.t, CAST(c.total_orders + a.n AS INTEGER) AS o2,
             CAST(CAST(c.total_spent AS DECIMAL(18,2)) + a.s AS DECIMAL(18,2)) AS s2
      FROM customers c LEFT JOIN a USING (customer_id)),
r0 AS (SELECT customer_id, name, email, phone, city,
  CASE WHEN n > 0 THEN CASE WHEN s2 >= 75000 OR o2 >= 15 THEN 'VIP' WHEN o2 >= 3 THEN 'Regular' ELSE 'New' END ELSE segment END AS segment,
  joined_date,
  CASE WHEN n > 0 THEN o2 ELSE total_orders END AS total_orders,
  CASE WHEN n > 0 THEN s2 ELSE CAST(total_spent AS DECIMAL(18,2)) END AS total_spent,
  CASE WHEN n > 0 THEN greatest(t, last_order_ts) ELSE last_order_ts END AS last_order_ts,
  CASE WHEN n > 0 THEN CAST(floor(s2 / 100) AS INTEGER) ELSE loyalty_points END AS loyalty_points
FROM j)
"""


CUSTOMER_ROLLUP_SQL = _rollup_sql() + "SELECT * FROM r0"


def inactive_customers(
    customers: DataFrame,
    order_lines: DataFrame,
    as_of: datetime = datetime(2026, 12, 31, tzinfo=S.ORIGIN.tzinfo),
    top: int = 8,
    deduplicated: bool = False,
) -> DataFrame:
    """Customers idle for three or more whole days at ``as_of``.

    Returns the ``top`` longest idle with the total count on every row.
    """
    lines = order_lines.where(F.col("ts") <= ts_lit(as_of))
    rolled = customer_rollup(customers, lines, deduplicated).where(F.col("total_orders") > 0)
    day_us = 86_400_000_000
    idle = F.coalesce(
        F.floor((F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("last_order_ts"))) / F.lit(day_us)),
        F.lit(S.NEVER_ORDERED_DAYS),
    ).cast("int")
    inactive = rolled.select("customer_id", "name", idle.alias("idle_days")).where(F.col("idle_days") >= S.INACTIVE_DAYS)
    order = [F.col("idle_days").desc(), F.col("customer_id").asc()]
    longest = inactive.orderBy(*order).limit(top)
    count = inactive.agg(F.count("*").cast("long").alias("n_inactive"))
    w = Window.orderBy(*order)
    return longest.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "name", "idle_days",
        count.scalar().alias("n_inactive"),
    )


INACTIVE_CUSTOMERS_SQL = _rollup_sql("WHERE ts <= TIMESTAMPTZ '2026-12-31 00:00:00+00'") + """,
x AS (SELECT customer_id, name,
        CAST(COALESCE(floor((epoch_us(TIMESTAMPTZ '2026-12-31 00:00:00+00') - epoch_us(last_order_ts)) / 86400000000), 999) AS INTEGER) AS idle_days
      FROM r0 WHERE total_orders > 0),
y AS (SELECT * FROM x WHERE idle_days >= 3)
SELECT CAST(row_number() OVER (ORDER BY idle_days DESC, customer_id) AS INTEGER) AS rank, customer_id, name, idle_days,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM y) AS n_inactive
FROM (SELECT * FROM y ORDER BY idle_days DESC, customer_id LIMIT 8)
"""
