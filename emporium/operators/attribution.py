"""Which storefront visits lead to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.money import money, money_sum
from emporium.functions.timecols import micros, utc_date
from emporium.sources.tables import distinct_by, lines_of

DAY_MICROS = 86_400_000_000


def credited_sales(order_lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Signed-in customers' sales lines with the visit each is credited to: ``order_id, total, visit_id, device``.

    That is the customer's latest visit of the 24 hours up to the sale, of
    equally late ones the highest ``visit_id``; both columns are null without
    one. Sales and visits are laid side by side per customer and UTC day, where
    each day also gets the last visit of the day before. So no sale is paired
    with many visits, and a customer with very many is spread over the days.
    """
    seen = visits.select("customer_id", utc_date(F.col("ts")).alias("day"), F.struct("ts", "visit_id", "device").alias("visit"))
    before = seen.groupBy("customer_id", "day").agg(F.max("visit").alias("visit")).withColumn("day", F.date_add("day", 1))
    sold = order_lines.select("customer_id", utc_date(F.col("ts")).alias("day"), F.struct("ts", "order_id", "total").alias("sale"))
    rows = seen.unionByName(before).unionByName(sold, allowMissingColumns=True)
    in_time = Window.partitionBy("customer_id", "day").orderBy(
        F.coalesce("visit.ts", "sale.ts"), F.col("sale").isNotNull(), "visit.visit_id"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = rows.withColumn("latest", F.last("visit", ignorenulls=True).over(in_time)).where("sale is not null")
    recent = micros(F.col("sale.ts")) - micros(F.col("latest.ts")) <= DAY_MICROS
    return latest.select("sale.order_id", "sale.total", *[F.when(recent, F.col(f"latest.{c}")).alias(c) for c in ("visit_id", "device")])


def sales_by_device(order_lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Per device: signed-in visits, how many of them led to a sale, and what those sales brought in.

    Sales without a visit to credit, guests' among them, are the row ``(no visit)``.
    """
    signed_in = F.col("customer_id").isNotNull() & (F.col("customer_id") != "GUEST")
    known = distinct_by(visits.where(signed_in), "visit_id", "customer_id", "ts", "device")
    known = known.withColumn("device", F.coalesce("device", F.lit("(unknown)")))
    sales = lines_of(order_lines.where(~F.col("is_return")), "customer_id", "ts", "total")
    sales = sales.withColumn("total", money("total"))

    totals = [F.count("*").alias("sales_lines"), money_sum("total").alias("revenue")]
    per_visit = credited_sales(sales.where(signed_in), known).groupBy("visit_id", "device").agg(*totals)
    guests = sales.where(~F.coalesce(signed_in, F.lit(False))).agg(*totals).where("sales_lines > 0")
    rows = known.groupBy("device").agg(F.count("*").alias("visits"))
    rows = rows.unionByName(per_visit, allowMissingColumns=True).unionByName(guests, allowMissingColumns=True)
    return (
        rows.groupBy(F.coalesce("device", F.lit("(no visit)")).alias("device"))
        .agg(
            F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"),
            F.count("visit_id").alias("buying_visits"),
            F.coalesce(F.sum("sales_lines"), F.lit(0)).alias("sales_lines"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("conversion", F.when(F.col("visits") > 0, F.col("buying_visits") / F.col("visits")))
    )


SALES_BY_DEVICE_SQL = """
WITH v AS (SELECT DISTINCT visit_id, customer_id, ts, COALESCE(device, '(unknown)') AS device FROM visits
           WHERE customer_id IS NOT NULL AND customer_id <> 'GUEST'),
l AS (SELECT DISTINCT order_id, customer_id, ts, CAST(total AS DECIMAL(18,2)) AS total FROM order_lines WHERE NOT is_return),
c AS (SELECT l.order_id, any_value(l.total) AS total, max(struct_pack(ts := v.ts, id := v.visit_id)).id AS visit_id
      FROM l LEFT JOIN v ON v.customer_id = l.customer_id AND v.ts <= l.ts AND v.ts >= l.ts - INTERVAL 24 HOUR
      GROUP BY l.order_id),
s AS (SELECT COALESCE(v.device, '(no visit)') AS device, COUNT(DISTINCT c.visit_id) AS buying, COUNT(*) AS n, SUM(c.total) AS revenue
      FROM c LEFT JOIN v USING (visit_id) GROUP BY 1),
d AS (SELECT device, COUNT(*) AS visits FROM v GROUP BY 1)
SELECT device, CAST(COALESCE(visits, 0) AS BIGINT) AS visits, CAST(COALESCE(buying, 0) AS BIGINT) AS buying_visits,
       CAST(COALESCE(n, 0) AS BIGINT) AS sales_lines, CAST(COALESCE(revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN visits > 0 THEN COALESCE(buying, 0) / visits END AS conversion
FROM d FULL JOIN s USING (device)
"""
