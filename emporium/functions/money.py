"""Money arithmetic in exact decimals.

Money is decimal(18,2); percentages are applied as ``x * (100 - p) / 100``
and rounded half-up to cents after each step, the way the store prices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.settings import BULK_TIERS

MONEY_TYPE = "decimal(18,2)"


def money(col: Column | str) -> Column:
    """Cast to decimal(18,2); a DOUBLE rounds half-up to cents."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY_TYPE)


def money_sum(col: Column | str) -> Column:
    """Exact sum of money, 0 when there is nothing to sum."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_TYPE)


def percent(col: Column | str) -> Column:
    """A percentage as decimal(5,2); null and non-positive values become 0."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("decimal(5,2)")
    return F.when(d > 0, d).otherwise(F.lit(0).cast("decimal(5,2)"))


def take_percent(price: Column, pct: Column) -> Column:
    """``round(price * (100 - pct) / 100, 2)`` half-up when ``pct`` > 0, else ``price``."""
    cut = F.round(price * (F.lit(100) - pct) / F.lit(100), 2)
    return F.when(pct > 0, cut.cast(MONEY_TYPE)).otherwise(price.cast(MONEY_TYPE))


def bulk_percent(quantity: Column, tiers=BULK_TIERS) -> Column:
    """Percent off of the highest bulk tier whose threshold ``quantity`` reaches."""
    expr = F.lit(0)
    for threshold, pct in tiers:  # ascending, so later tiers override
        expr = F.when(quantity >= threshold, F.lit(pct)).otherwise(expr)
    return expr.cast("int")


def next_tier(quantity: Column, tiers=BULK_TIERS) -> tuple[Column, Column]:
    """Threshold and percent of the lowest tier above ``quantity`` (null past the top)."""
    threshold = F.lit(None).cast("int")
    pct = F.lit(None).cast("int")
    for tier_min, tier_pct in reversed(tiers):  # descending, so lower tiers override
        threshold = F.when(quantity < tier_min, F.lit(tier_min)).otherwise(threshold)
        pct = F.when(quantity < tier_min, F.lit(tier_pct)).otherwise(pct)
    return threshold, pct


def unit_price(selling_price: Column, discount: Column, quantity: Column | None, tiers=BULK_TIERS) -> Column:
    """Unit price after the product discount, then the bulk discount.

    Each step rounds half-up to cents. Without ``quantity`` no bulk
    discount applies.
    """
    price = take_percent(money(selling_price), percent(discount))
    if quantity is None:
        return price
    return take_percent(price, bulk_percent(quantity, tiers))


def ratio_half_up(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half-up (away from zero), exactly.

    Both are whole numbers (``denominator`` > 0). The remainder is taken
    off before dividing, so the division is exact and no intermediate
    decimal rounding can move the result across a boundary, however large
    the denominator.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    mag = (F.abs(num) * 2 + den).cast("decimal(38,0)")
    twice = (den * 2).cast("decimal(38,0)")
    q = ((mag - F.pmod(mag, twice)) / twice).cast("decimal(38,0)")
    return F.when(num < 0, -q).otherwise(q)
