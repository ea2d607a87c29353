"""Products that are bought together, to recommend beside a product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def baskets(order_lines: DataFrame) -> DataFrame:
    """``(confirmation_no, product_id)``: what each checkout sold, every product once.

    Replayed copies of a line give the same pair, so the feed needs no
    de-duplication of its own.
    """
    sold = order_lines.where(F.col("manual") & ~F.col("is_return"))
    return sold.select("confirmation_no", "product_id").dropna().distinct()


def bought_together(order_lines: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products most often in one checkout with each product.

    ``confidence`` is the share of the product's checkouts that hold the
    partner too, ``lift`` how many times more often that is than if the two
    were bought independently. Of equally frequent partners the one sold less
    elsewhere comes first.

    Pairs are made checkout by checkout and counted before they are shuffled,
    each unordered pair once. No task thus sees all checkouts of a best seller,
    only its partners' counts.
    """
    sold = baskets(order_lines)
    pairs = (
        sold.withColumnRenamed("product_id", "a")
        .join(sold.withColumnRenamed("product_id", "b"), "confirmation_no")
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("baskets"))
    )
    both_ways = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_id")),
                        F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_id")))
    pairs = pairs.select("baskets", F.inline(both_ways))
    per = sold.groupBy("product_id").agg(F.count("*").alias("n"))
    partners = pairs.join(per.select(F.col("product_id").alias("partner_id"), F.col("n").alias("n_partner")), "partner_id")
    first = Window.partitionBy("product_id").orderBy(F.desc("baskets"), F.asc("n_partner"), F.asc("partner_id"))
    best = partners.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
    total = sold.agg(F.count_distinct("confirmation_no").alias("n")).scalar().cast("double")
    n, m = F.col("n").cast("double"), F.col("n_partner").cast("double")
    return best.join(per, "product_id").select(
        "product_id", "rank", "partner_id", "baskets",
        (F.col("baskets") / n).alias("confidence"),
        (F.col("baskets") * total / (n * m)).alias("lift"),
    )


BOUGHT_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT confirmation_no AS c, product_id AS p FROM order_lines
           WHERE manual AND NOT is_return AND confirmation_no IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT p, COUNT(*) AS n FROM s GROUP BY p),
j AS (SELECT a.p AS product_id, b.p AS partner_id, COUNT(*) AS baskets FROM s a JOIN s b ON a.c = b.c AND a.p <> b.p GROUP BY ALL),
r AS (SELECT j.*, na.n AS na, nb.n AS nb,
        row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, nb.n, partner_id) AS rank
      FROM j JOIN n na ON na.p = product_id JOIN n nb ON nb.p = partner_id)
SELECT product_id, CAST(rank AS INTEGER) AS rank, partner_id, baskets, baskets / na AS confidence,
       baskets / na / (nb / (SELECT COUNT(DISTINCT c) FROM s)) AS lift
FROM r WHERE rank <= 5
"""
