"""Connected components of a graph given as a table of links.

Alternates the large-star and small-star steps, each a grouped minimum and a
join, until the links form one star around the smallest node of every
component. Every round is written to the shared checkpoint folder, so lost
executors cost no more than one round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links``' two columns; a component is named by its smallest node.

    Links have no direction; links with a null end and of a node to itself
    are ignored. No links give no rows.
    """
    work_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    stars = stars.where(a.isNotNull() & b.isNotNull() & (F.col("high") != F.col("low"))).distinct().checkpoint()
    before = None
    while True:
        both = stars.union(stars.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (
            both.join(least, "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link")
        )
        stars = small.select("link.*").where("high != low").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select("low").distinct()
    return stars.union(roots.select("low", "low")).toDF("node", "component")


def roots_of_pairs(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes ``0..n-1`` linked pairwise by ``a[i]``-``b[i]``: the smallest node of each node's component."""
    root = np.arange(n)
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root
