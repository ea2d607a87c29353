"""Sales totals with every subtotal, for drilling down without rereading the lines."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.money import money, money_sum
from emporium.functions.timecols import utc_date
from emporium.sources.tables import lines_of


def _subsets(names: tuple[str, ...]) -> list[tuple[str, ...]]:
    return [chosen for n in range(len(names) + 1) for chosen in combinations(names, n)]


def sales_cube(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, returns, profit, units and buyers for all subsets of month, category, city and segment.

    ``grouped_by`` names a row's dimensions; the others are null. City and
    segment are the customer's, null for guests and unknown customers.

    The lines are first reduced to one row per month, category and customer.
    There each buyer is marked where they first buy in all, in a month and in a
    category, so that marks add up to distinct buyers like any other sum. All
    subtotals then come from one small table without customers.
    """
    lines = lines_of(order_lines, "customer_id", "category", "ts", "is_return", "total", "profit", "quantity")
    sale = ~F.col("is_return")
    month = F.trunc(utc_date(F.col("ts")), "month").alias("month")
    least = lines.groupBy(month, "category", "customer_id").agg(
        money_sum(F.when(sale, money("total"))).alias("sales"),
        money_sum(F.when(~sale, money("total"))).alias("returns"),
        money_sum(money("profit")).alias("profit"),
        F.coalesce(F.sum(F.when(sale, F.col("quantity").cast("long"))), F.lit(0)).alias("units"),
        F.max(sale).alias("bought"),
    )
    people = customers.select("customer_id", "city", "segment", F.lit(True).alias("known"))
    least = least.join(people, "customer_id", "left").withColumn("bought", F.col("bought") & F.coalesce("known", F.lit(False))).drop("known")
    marked = _mark_buyers(least, ("customer_id", "city", "segment"))

    dimensions = ("month", "category", "city", "segment")
    sums = [*[money_sum(c).alias(c) for c in ("sales", "returns", "profit")], *[F.sum(c).alias(c) for c in ("units", *_MARKS)]]
    flags = {"month": "all_months", "category": "all_categories", "city": "all_cities", "segment": "all_segments"}
    cube = marked.groupBy(*dimensions).agg(*sums).groupingSets([[*chosen] for chosen in _subsets(dimensions)], *dimensions).agg(
        *[F.grouping(name).alias(flag) for name, flag in flags.items()], *sums)
    by_month, by_category = F.col("all_months") == 0, F.col("all_categories") == 0
    buyers = F.when(by_month & by_category, F.col("new_in_both")).when(by_month, F.col("new_in_month")).when(
        by_category, F.col("new_in_category")).otherwise(F.col("new"))
    grouped_by = F.concat_ws(",", *[F.when(F.col(flag) == 0, F.lit(name)) for name, flag in flags.items()])
    return cube.select(grouped_by.alias("grouped_by"), *flags, "sales", "returns", "profit", "units", buyers.alias("buyers"))


_MARKS = ("new", "new_in_month", "new_in_category", "new_in_both")


def _mark_buyers(rows: DataFrame, person: tuple[str, ...]) -> DataFrame:
    """Add 1 where a person first buys in all, in the month, in the category and in both, else 0."""
    in_time = Window.partitionBy(*person).orderBy(F.desc("bought"), "month", "category")
    in_category = Window.partitionBy(*person, "category").orderBy(F.desc("bought"), "month")
    first = F.row_number().over(in_time) == 1
    other_month = ~F.lag("month").over(in_time).eqNullSafe(F.col("month"))
    other_category = ~F.lag("category").over(in_time).eqNullSafe(F.col("category"))
    marks = (first, first | other_month, F.row_number().over(in_category) == 1, first | other_month | other_category)
    return rows.select("*", *[(F.col("bought") & mark).cast("int").alias(name) for name, mark in zip(_MARKS, marks)])


SALES_CUBE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
j AS (SELECT CAST(date_trunc('month', timezone('UTC', l.ts)) AS DATE) AS month, l.category, c.city, c.segment,
             NOT l.is_return AS sale, CAST(l.total AS DECIMAL(18,2)) AS total, CAST(l.profit AS DECIMAL(18,2)) AS profit,
             l.quantity, c.customer_id AS buyer
      FROM l LEFT JOIN customers c USING (customer_id))
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(city) = 0 THEN 'city' END, CASE WHEN grouping(segment) = 0 THEN 'segment' END) AS grouped_by,
       month, category, city, segment,
       CAST(COALESCE(SUM(total) FILTER (sale), 0) AS DECIMAL(18,2)) AS sales,
       CAST(COALESCE(SUM(total) FILTER (NOT sale), 0) AS DECIMAL(18,2)) AS returns,
       CAST(SUM(profit) AS DECIMAL(18,2)) AS profit, CAST(COALESCE(SUM(quantity) FILTER (sale), 0) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT buyer) FILTER (sale) AS BIGINT) AS buyers
FROM j GROUP BY CUBE (month, category, city, segment) HAVING COUNT(*) > 0
"""
