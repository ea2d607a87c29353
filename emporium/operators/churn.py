"""The risk that a customer buys nothing in the coming week.

The weeks before are the teacher: for each of them it is known what a customer
had bought until then, and whether any purchase followed. Customers are put into
a bounded number of groups by how much and how lately they bought; Spark counts
each group, and a logistic regression over the counts gives every group its
risk. Whole counts make the result independent of row order and partitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.timecols import ts_lit
from emporium.sources.tables import distinct_lines

DAY = timedelta(days=1)
FEATURES = ("bought", "lately", "idle", "earlier")
#: Levels of each feature; larger values share the last one.
LEVELS = 14


def _level(value: Column, per_doubling: float = 1.0) -> Column:
    """0 for 0, then one more with every doubling of ``value``."""
    return F.least(F.floor(F.log2(F.coalesce(value, F.lit(0)).cast("double") + 1) * per_doubling), F.lit(LEVELS - 1)).cast("int")


def _histories(customers: DataFrame, order_lines: DataFrame, times: list[datetime], horizon: timedelta) -> DataFrame:
    """Each customer's features at each of ``times``, and whether nothing was bought within ``horizon`` after; one pass over the lines."""
    lines = order_lines.where(~F.col("is_return") & F.col("customer_id").isNotNull() & (F.col("ts") < ts_lit(max(times))))
    at = []
    for time in times:
        before = F.col("ts") < ts_lit(time)
        lately = before & (F.col("ts") >= ts_lit(time - 4 * horizon))
        after = (F.col("ts") >= ts_lit(time)) & (F.col("ts") < ts_lit(time + horizon))
        at.append(F.struct(
            ts_lit(time).alias("time"), F.count_if(before).alias("bought"), F.count_if(lately).alias("lately"),
            F.max(F.when(before, F.col("ts"))).alias("last"), (F.count_if(after) == 0).alias("lapsed")))
    per = distinct_lines(lines, "customer_id", "ts").groupBy("customer_id").agg(F.array(*at).alias("at"))
    rows = per.join(customers.select("customer_id", "total_orders"), "customer_id").select("customer_id", "total_orders", F.inline("at"))
    idle = (F.unix_micros("time") - F.unix_micros("last")) / (DAY // timedelta(microseconds=1))
    return rows.where("bought > 0").select(
        "customer_id", "time", "lapsed", _level(F.col("bought"), 1.5).alias("bought"), _level(F.col("lately"), 2).alias("lately"), _level(idle, 2).alias("idle"),
        _level(F.greatest("total_orders", F.lit(0)), 1.5).alias("earlier"))


def _terms(levels: np.ndarray) -> np.ndarray:
    """What the regression weighs: every feature's level, and its square for bends."""
    scaled = levels / LEVELS
    return np.hstack([np.ones((len(levels), 1)), scaled, scaled**2])


def _fit(levels: np.ndarray, lapsed: np.ndarray, total: np.ndarray, latest: np.ndarray) -> np.ndarray:
    """Weights by Newton's method, then shifted so that the latest week's mean risk is that week's share of lapsed customers."""
    x = _terms(levels)
    weights = np.zeros(x.shape[1])
    weights[0] = np.log((lapsed.sum() + 1) / (total.sum() - lapsed.sum() + 1))
    held = np.full(x.shape[1], 1.0)
    held[0] = 0.0
    for _ in range(25):
        risk = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (lapsed - total * risk) - held * weights
        bend = (x * (total * risk * (1 - risk))[:, None]).T @ x + np.diag(held + 1e-9)
        weights = weights + np.linalg.solve(bend, slope)
    share = (latest @ lapsed + 1) / (latest @ total + 2)
    low, high = -20.0, 20.0
    for _ in range(60):
        shift = (low + high) / 2
        mean = (latest * total) @ (1 / (1 + np.exp(-x @ weights - shift))) / max(1, latest @ total)
        low, high = (shift, high) if mean < share else (low, shift)
    weights[0] += (low + high) / 2 if latest @ total else 0
    return weights


def churn_risk(customers: DataFrame, order_lines: DataFrame, as_of: datetime, weeks: int = 3, horizon: timedelta = 7 * DAY) -> DataFrame:
    """For every customer with a purchase before ``as_of``, the chance that none follows within ``horizon``.

    Learns from the ``weeks`` last periods of that length before ``as_of``;
    later purchases are not read. Only the counts of at most ``LEVELS`` to the
    power of four groups a period reach the driver.
    """
    times = [as_of - i * horizon for i in range(weeks + 1)]
    rows = _histories(customers, order_lines, times, horizon)
    past = rows.where(F.col("time") < ts_lit(as_of)).groupBy((F.col("time") == ts_lit(times[1])).cast("int").alias("latest"), *FEATURES)
    counts = past.agg(F.count_if("lapsed"), F.count("*")).orderBy("latest", *FEATURES).collect()
    if counts:
        table = np.array(counts, np.float64)
        weights = _fit(table[:, 1:-2], table[:, -2], table[:, -1], table[:, 0])
    else:  # nobody bought before the last period, so there is nothing to learn from
        weights = np.zeros(1 + 2 * len(FEATURES))
    score = F.lit(float(weights[0]))
    for i, name in enumerate(FEATURES, 1):
        level = F.col(name) / LEVELS
        score = score + level * float(weights[i]) + level * level * float(weights[i + len(FEATURES)])
    return rows.where(F.col("time") == ts_lit(as_of)).select("customer_id", (1 / (1 + F.exp(-score))).alias("risk"))
