"""How long customers go on buying after they joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.money import MONEY_TYPE, money, money_sum
from emporium.functions.timecols import utc_date
from emporium.sources.tables import distinct_lines


def customer_retention(customers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Buyers and revenue of every joining month in every week with sales.

    Sales are summed per customer and week first, so a busy customer or cohort
    is spread over many tasks. Weeks begin on Monday, UTC.
    """
    joined = customers.select("customer_id", F.trunc(utc_date(F.col("joined_date")), "month").alias("cohort"))
    sales = distinct_lines(order_lines.where(~F.col("is_return") & F.col("customer_id").isNotNull()), "customer_id", "ts", "total")
    weekly = sales.groupBy("customer_id", F.trunc(utc_date(F.col("ts")), "week").alias("week")).agg(money_sum(money("total")).alias("spent"))
    active = weekly.join(joined, "customer_id").groupBy("cohort", "week").agg(
        F.count("*").alias("buyers"), F.sum("spent").cast(MONEY_TYPE).alias("revenue")
    )
    weeks = active.agg(F.collect_set("week")).scalar()  # one date per calendar week
    cohorts = joined.groupBy("cohort").agg(F.count("*").alias("cohort_size")).select("cohort", "cohort_size", F.explode(weeks).alias("week"))
    buyers = F.coalesce(F.col("buyers"), F.lit(0))
    return cohorts.join(active, ["cohort", "week"], "left").select(
        "cohort", "week", "cohort_size", buyers.alias("buyers"),
        F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY_TYPE)).alias("revenue"), (buyers / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_RETENTION_SQL = """
WITH c AS (SELECT customer_id, CAST(date_trunc('month', timezone('UTC', joined_date)) AS DATE) AS cohort FROM customers),
s AS (SELECT c.cohort, c.customer_id, CAST(date_trunc('week', timezone('UTC', l.ts)) AS DATE) AS week, CAST(l.total AS DECIMAL(18,2)) AS total
      FROM (SELECT DISTINCT * FROM order_lines WHERE NOT is_return) l JOIN c ON c.customer_id = l.customer_id),
g AS (SELECT * FROM (SELECT cohort, COUNT(*) AS n FROM c GROUP BY cohort) CROSS JOIN (SELECT DISTINCT week FROM s))
SELECT g.cohort, g.week, CAST(g.n AS BIGINT) AS cohort_size, CAST(COUNT(DISTINCT s.customer_id) AS BIGINT) AS buyers,
  CAST(COALESCE(SUM(s.total), 0) AS DECIMAL(18,2)) AS revenue, COUNT(DISTINCT s.customer_id) / g.n AS retention
FROM g LEFT JOIN s ON s.cohort = g.cohort AND s.week = g.week GROUP BY g.cohort, g.week, g.n
"""
