"""The price of every product at any time, from admin edits and price nudges.

Costs and discounts are simply the last value that an edit set. The price also
depends on every nudge before, since each step rounds; that is the one part
that has to be walked (see :func:`emporium.functions.folds.fold_in_parts`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium import settings as S
from emporium.functions.folds import fold_in_parts
from emporium.functions.money import MONEY_TYPE, money, money_sum
from emporium.functions.scan import last_known
from emporium.functions.timecols import utc_hour_index
from emporium.sources.tables import distinct_lines

#: What happens first when a product is edited and nudged at the same time.
EDIT, NUDGE = 0, 5
#: Price steps of one product that a task walks at most.
STEPS_PER_PART = 100_000

_PLAIN = "decimal(5,2)"


def cents(value: Column) -> Column:
    return (value * 100).cast("long")


def _half_up(value: int, unit: int) -> int:
    """``value / unit`` rounded to a whole number, halves away from zero."""
    whole = (2 * abs(value) + unit) // (2 * unit)
    return whole if value >= 0 else -whole


def walk_prices(rows: pd.DataFrame, price: int) -> np.ndarray:
    """The price in cents after every step, from ``price`` on.

    A row sets the price to ``fixed``, or else moves it by ``change`` ten-thousandths to a whole unit, at least to ``floor``.
    """
    out = np.empty(len(rows), np.int64)
    fixed = rows["fixed"].to_numpy(np.float64, na_value=np.nan)
    sets = ~np.isnan(fixed)
    steps = zip(sets.tolist(), np.where(sets, fixed, 0).astype(np.int64).tolist(), rows["change"].tolist(), rows["floor"].tolist())
    for i, (fixes, value, change, floor) in enumerate(steps):
        price = value if fixes else max(100 * _half_up(price * (10_000 + change), 1_000_000), floor)
        out[i] = price
    return out


def price_steps(products: DataFrame, product_edits: DataFrame, price_nudges: DataFrame, steps_per_part: int = STEPS_PER_PART) -> DataFrame:
    """Price, cost and discount of known products after each of their edits and nudges.

    ``id, ts, kind, n`` tell the order of the steps (``n`` is the edit's or
    nudge's own id); ``selling_price, cost_price, discount`` follow. Edits that
    leave all three alone are steps as well.
    """
    start = products.select("id", money("selling_price").alias("p0"), money("cost_price").alias("c0"),
                            F.coalesce(F.col("discount").cast(_PLAIN), F.lit(0).cast(_PLAIN)).alias("d0"))
    none = F.lit(None)
    edits = product_edits.select(
        F.col("product_id").alias("id"), "ts", F.lit(EDIT).alias("kind"), F.col("edit_id").alias("n"),
        money("selling_price").alias("fixed"), money("cost_price").alias("cost"), F.col("discount").cast(_PLAIN).alias("off"),
        none.cast("long").alias("change"),
    )
    nudges = price_nudges.select(
        F.col("product_id").alias("id"), "ts", F.lit(NUDGE).alias("kind"), F.col("nudge_id").alias("n"),
        none.cast(MONEY_TYPE).alias("fixed"), none.cast(MONEY_TYPE).alias("cost"), none.cast(_PLAIN).alias("off"),
        (F.col("pct_change").cast("decimal(6,4)") * 10_000).cast("long").alias("change"),
    )
    order = ["ts", "kind", "n"]
    steps = last_known(edits.unionByName(nudges), ["id"], [F.col(c) for c in order], ["cost", "off"], utc_hour_index(F.col("ts")))
    steps = steps.join(start, "id").select(
        "id", *order, cents(F.col("fixed")).alias("fixed"), "change", F.coalesce("cost", "c0").alias("cost_price"),
        F.coalesce("off", "d0").alias("discount"), cents(F.col("p0")).alias("opening"),
    )
    floor = cents(F.round(F.col("cost_price") * F.lit(S.PRICE_FLOOR_MARKUP).cast("decimal(3,2)"), 2))
    # An edit that sets no price is no step of the price; what it leaves is found from the step before.
    moves = steps.where("fixed is not null or change is not null").select(
        "id", *order, "opening", "fixed", F.coalesce("change", F.lit(0)).alias("change"), floor.alias("floor"))
    prices = fold_in_parts(moves, "id", order, "opening", "price", walk_prices, steps_per_part, utc_hour_index(F.col("ts")))
    known = steps.join(prices, ["id", *order], "left")
    known = last_known(known, ["id"], [F.col(c) for c in order], ["price"], utc_hour_index(F.col("ts")))
    price = (F.coalesce("price", "opening").cast("decimal(20,0)") / 100).cast(MONEY_TYPE)
    return known.select("id", *order, price.alias("selling_price"), "cost_price", "discount")


def price_history(products: DataFrame, steps: DataFrame) -> DataFrame:
    """Every version of each product's price, cost and discount, with the time it held.

    ``steps`` are the :func:`price_steps`. Of several steps at one time the last
    counts; one that changes nothing starts no version. The first version has
    no ``valid_from`` and the last no ``valid_to``.
    """
    values = ["selling_price", "cost_price", "discount"]
    last = steps.groupBy("id", "ts").agg(F.max_by(F.struct(*values), F.struct("kind", "n")).alias("v"))
    first = products.select("id", F.lit(None).cast("timestamp").alias("ts"), F.struct(
        money("selling_price").alias("selling_price"), money("cost_price").alias("cost_price"),
        F.coalesce(F.col("discount").cast(_PLAIN), F.lit(0).cast(_PLAIN)).alias("discount")).alias("v"))
    by_time = Window.partitionBy("id").orderBy(F.asc_nulls_first("ts"))
    before = F.lag("v").over(by_time)
    new = first.unionByName(last).withColumn("before", before).where(F.col("ts").isNull() | ~F.col("before").eqNullSafe(F.col("v")))
    return new.select(
        "id", F.row_number().over(by_time).alias("version"), "v.*", F.col("ts").alias("valid_from"), F.lead("ts").over(by_time).alias("valid_to"),
    )


def priced_sales(order_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Every sale of a known product beside the price version then in force.

    ``reduction`` is what the buyer paid less per unit than the list price.
    Versions and sales are laid on one time line and the last version is
    carried forward, so each sale meets exactly one version and a best seller's
    sales spread over many tasks.
    """
    sales = distinct_lines(order_lines.where(~F.col("is_return")), "product_id", "ts", "unit_price")
    version = F.struct("version", "selling_price", "discount")
    none = F.lit(None)
    line = history.select("id", F.coalesce("valid_from", F.lit("0001-01-01").cast("timestamp")).alias("ts"), none.cast("string").alias("order_id"),
                          none.cast(MONEY_TYPE).alias("unit_price"), version.alias("v"))
    line = line.unionByName(sales.select(F.col("product_id").alias("id"), "ts", "order_id", money("unit_price").alias("unit_price")), allowMissingColumns=True)
    # A version that begins at the time of a sale holds for that sale.
    order = [F.col("ts"), F.asc_nulls_first("order_id")]
    met = last_known(line, ["id"], order, ["v"], utc_hour_index(F.col("ts"))).where("order_id is not null and v is not null")
    return met.select("order_id", F.col("id").alias("product_id"), "ts", "v.version", F.col("v.selling_price").alias("list_price"), "v.discount",
                      "unit_price", (F.col("v.selling_price") - F.col("unit_price")).cast(MONEY_TYPE).alias("reduction"))


def price_realisation(priced: DataFrame) -> DataFrame:
    """Per product and price version, its sales lines and what was given away against the list price."""
    return priced.groupBy("product_id", "version", "list_price").agg(
        F.count("*").alias("sales_lines"), money_sum("reduction").alias("reduction"))
