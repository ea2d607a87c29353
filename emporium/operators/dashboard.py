"""The dashboard's headline KPIs in one row."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium import settings as S
from emporium.operators import inventory, sales
from emporium.functions.timecols import completed_ticks, ts_lit


def kpi_snapshot(
    order_lines: DataFrame, visits: DataFrame, products: DataFrame,
    origin: datetime = S.ORIGIN, as_of: datetime = S.AS_OF, deduplicated: bool = False,
) -> DataFrame:
    """Revenue, net profit, orders, today's visits, budget and stock, as of ``as_of``.

    Each part is a one-row aggregate, combined as scalar subqueries.
    """
    expenses = sales.expenses_for(completed_ticks(origin, as_of))
    net = sales.statement("net", F.col("S") + F.col("R"), F.col("C") - F.col("RC"), expenses)
    pnl = sales.pnl_totals(order_lines, as_of, deduplicated).select(F.col("n_sales").alias("orders"), F.inline(F.array(net)))
    today = (as_of - timedelta(microseconds=1)).astimezone(S.ORIGIN.tzinfo).date()
    start = datetime(today.year, today.month, today.day, tzinfo=S.ORIGIN.tzinfo)
    v = visits.where((F.col("ts") >= ts_lit(start)) & (F.col("ts") < ts_lit(start + timedelta(days=1))))
    n_visits = v.select("visit_id").distinct().agg(F.count("*").cast("long").alias("visitors_today"))
    value = inventory.inventory_value(products)
    health = inventory.inventory_health(products).select(F.col("health_pct"), F.col("label").alias("health_label"))
    # Every other part is a one-row aggregate, read as a scalar subquery.
    return pnl.select(
        "revenue", "net_profit",
        F.when(F.col("net_profit") >= 0, "profit").otherwise("loss").alias("result"),
        "orders",
        n_visits.scalar().alias("visitors_today"),
        "budget",
        value.scalar().alias("inventory_value"),
        health.select("health_pct").scalar().alias("health_pct"),
        health.select("health_label").scalar().alias("health_label"),
    )


KPI_SNAPSHOT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
t AS (SELECT
   COALESCE(SUM(CAST(total AS DECIMAL(18,2))) FILTER (WHERE NOT is_return), 0)
   + COALESCE(SUM(CAST(total AS DECIMAL(18,2))) FILTER (WHERE is_return), 0) AS revenue,
   COALESCE(SUM(CAST(unit_cost AS DECIMAL(18,2)) * quantity) FILTER (WHERE NOT is_return), 0)
   - COALESCE(SUM(CAST(unit_cost AS DECIMAL(18,2)) * quantity) FILTER (WHERE is_return), 0) AS cogs,
   COUNT(*) FILTER (WHERE NOT is_return) AS orders
 FROM l WHERE ts <= TIMESTAMPTZ '2027-01-01 00:00:00+00'),
n AS (SELECT CAST(revenue AS DECIMAL(18,2)) AS revenue,
             CAST(revenue - cogs - CAST(15100 * 22080 / 240.0 AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS net_profit,
             CAST(orders AS BIGINT) AS orders FROM t),
v AS (SELECT CAST(COUNT(DISTINCT visit_id) AS BIGINT) AS visitors_today FROM visits
      WHERE ts >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND ts < TIMESTAMPTZ '2027-01-01 00:00:00+00'),
iv AS (SELECT CAST(COALESCE(SUM(quantity * CAST(cost_price AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS inventory_value,
              COUNT(*) FILTER (WHERE quantity > 15) AS h, COUNT(*) AS c FROM products),
hp AS (SELECT inventory_value,
              CAST(CASE WHEN c > 0 THEN floor((h * 2000 + c) / (2 * c)) / 10 ELSE 100 END AS DECIMAL(4,1)) AS health_pct FROM iv)
SELECT n.revenue, n.net_profit, CASE WHEN n.net_profit >= 0 THEN 'profit' ELSE 'loss' END AS result, n.orders,
       v.visitors_today, CAST(2000000 + n.net_profit AS DECIMAL(18,2)) AS budget, hp.inventory_value, hp.health_pct,
       CASE WHEN hp.health_pct >= 80 THEN 'Healthy' WHEN hp.health_pct >= 50 THEN 'Needs attention' ELSE 'Critical' END
         AS health_label
FROM n, v, hp
"""
