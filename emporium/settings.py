"""Business constants of the store, kept in one place.

Every threshold here is a default; the operators take them as keyword
arguments so a caller can change them without editing code.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Clock of the store's reports: ticks are 6-minute slices counted from ORIGIN.
ORIGIN = datetime(2026, 10, 1, 0, 0, tzinfo=timezone.utc)
AS_OF = datetime(2027, 1, 1, 0, 0, tzinfo=timezone.utc)
TICK_MINUTES = 6
TICKS_PER_DAY = 240

# Stock buckets: out of stock at 0, low up to 15, in stock up to 150.
LOW_STOCK_MAX = 15
IN_STOCK_MAX = 150
HEALTHY_STOCK_MIN = 16  # "quantity > 15"
REORDER_POINT = 40

# Bulk discount tiers as (minimum units, percent off), ascending.
BULK_TIERS = ((5, 5), (10, 10), (20, 15))

# Free shipping threshold in the store's currency.
FREE_SHIPPING_MIN = 999

# Customer segments: VIP at 75,000 spend or 15 lines, Regular at 3 lines.
VIP_SPEND = 75000
VIP_LINES = 15
REGULAR_LINES = 3
POINTS_PER = 100  # one loyalty point per 100 spent

# Daily running costs (per business day of 240 ticks) and opening budget.
DAILY_EXPENSES = {
    "staff": 7500,
    "rent": 3000,
    "utilities": 800,
    "marketing": 2200,
    "logistics": 1600,
}
DAILY_EXPENSE_TOTAL = sum(DAILY_EXPENSES.values())  # 15,100
OPENING_BUDGET = 2_000_000

# Delivery progress thresholds: share of the promised span elapsed.
DELIVERED_AT = 1.0
OUT_FOR_DELIVERY_AT = 0.66
SHIPPED_AT = 0.3

# Days without an order after which a customer counts as inactive.
INACTIVE_DAYS = 3
NEVER_ORDERED_DAYS = 999

# Price floor for nudges: cost plus two percent.
PRICE_FLOOR_MARKUP = "1.02"

# Fallback image folder for categories without an image pool.
IMAGE_FALLBACK_PREFIX = "/assets/category_fallback/"

# Confirmation numbers quoted in messages start with this prefix.
CONFIRMATION_PREFIX = "ord-"
