"""Orders as customers see them: summaries, lookups, delivery and returns."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium import settings as S
from emporium.functions.money import MONEY_TYPE, money, money_sum
from emporium.functions.rules import delivery_status as status_of
from emporium.functions.text import normalise, rx
from emporium.functions.timecols import ts_lit
from emporium.sources.tables import distinct_lines, lines_of

DELIVERY_AS_OF = datetime(2026, 12, 31, 22, 0, tzinfo=timezone.utc)


def checkouts(order_lines: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per checkout (manual sales lines sharing a confirmation number)."""
    # Copies are equal, so the filter may come first and reaches the scan.
    sold = order_lines.where(F.col("manual") & ~F.col("is_return") & F.col("confirmation_no").isNotNull())
    lines = lines_of(sold, "confirmation_no", "ts", "delivery_date", deduplicated=deduplicated)
    return lines.groupBy("confirmation_no").agg(F.min("ts").alias("ts"), F.min("delivery_date").alias("delivery_date"))


def delivery_status(order_lines: DataFrame, as_of: datetime = DELIVERY_AS_OF, deduplicated: bool = False) -> DataFrame:
    now = ts_lit(as_of)
    c = checkouts(order_lines, deduplicated).where(F.col("ts") <= now)
    return c.select("confirmation_no", status_of(F.col("ts"), F.col("delivery_date"), now).alias("status"))


DELIVERY_STATUS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT confirmation_no, MIN(ts) AS ts, MIN(delivery_date) AS dd FROM l
      WHERE manual AND NOT is_return AND confirmation_no IS NOT NULL GROUP BY confirmation_no),
x AS (SELECT confirmation_no, dd, epoch_us(dd) - epoch_us(ts) AS span,
             epoch_us(TIMESTAMPTZ '2026-12-31 22:00:00+00') - epoch_us(ts) AS el
      FROM c WHERE ts <= TIMESTAMPTZ '2026-12-31 22:00:00+00')
SELECT confirmation_no, CASE WHEN dd IS NULL THEN 'Processing' WHEN span <= 0 THEN 'Delivered'
  WHEN el * 100 >= span * 100 THEN 'Delivered' WHEN el * 100 >= span * 66 THEN 'Out for delivery'
  WHEN el * 100 >= span * 30 THEN 'Shipped' ELSE 'Processing' END AS status FROM x
"""

# ---------------------------------------------------------------- order summaries


def order_groups(lines: DataFrame) -> DataFrame:
    """Summaries of checkout groups: lines sharing customer and confirmation number.

    A null confirmation number stands for the line's own order id. Item
    names are joined in ``order_id`` order, repeats kept.
    """
    keyed = lines.withColumn("confirmation_no", F.coalesce(F.col("confirmation_no"), F.col("order_id")))
    grouped = keyed.groupBy("customer_id", "confirmation_no").agg(
        F.min("ts").alias("first_ts"),
        F.min("delivery_date").alias("delivery_date"),
        F.array_sort(F.collect_list(F.struct("order_id", "product_name"))).alias("__items"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum(money("total")).alias("total"),
        F.max("payment_method").alias("payment_method"),
    )
    items = F.array_join(F.transform(F.col("__items"), lambda x: x["product_name"]), ", ")
    return grouped.withColumn("items", items).drop("__items")


GROUP_COLUMNS = ["first_ts", "delivery_date", "items", "units", "total", "payment_method"]
LINE_COLUMNS = ("customer_id", "confirmation_no", "ts", "delivery_date", "product_name", "quantity", "total",
              "payment_method", "is_return")


def order_history(order_lines: DataFrame, limit: int = 5, deduplicated: bool = False) -> DataFrame:
    """Every customer's ``limit`` latest orders.

    ``row_number() <= limit`` is planned as a partial group limit before the
    shuffle, so the busiest customer (often the guest account) is trimmed
    map-side.
    """
    lines = lines_of(order_lines, *LINE_COLUMNS, deduplicated=deduplicated).where(
        ~F.col("is_return") & F.col("customer_id").isNotNull()
    )
    groups = order_groups(lines)
    w = Window.partitionBy("customer_id").orderBy(F.col("first_ts").desc(), F.col("confirmation_no").asc())
    ranked = groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("customer_id", F.col("rank").cast("int").alias("rank"), "confirmation_no", *GROUP_COLUMNS)


def _groups_sql(where: str) -> str:
    return f"""
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT customer_id, COALESCE(confirmation_no, order_id) AS confirmation_no, MIN(ts) AS first_ts,
        MIN(delivery_date) AS delivery_date, string_agg(product_name, ', ' ORDER BY order_id) AS items,
        CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total,
        MAX(payment_method) AS payment_method
      FROM l {where} GROUP BY 1, 2)
"""


ORDER_HISTORY_SQL = _groups_sql("WHERE NOT is_return AND customer_id IS NOT NULL") + """
SELECT customer_id, CAST(rank AS INTEGER) AS rank, confirmation_no, first_ts, delivery_date, items, units, total, payment_method
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY first_ts DESC, confirmation_no) AS rank FROM g)
WHERE rank <= 5
"""


def quoted_confirmation(text: Column, prefix: str = S.CONFIRMATION_PREFIX) -> Column:
    """First whole word ``<prefix><letters or digits>`` in the text, upper-cased."""
    pattern = rx(r"\b(" + prefix.lower().replace("-", r"\-") + r"[a-z0-9]+)\b")
    found = F.regexp_extract(normalise(text), pattern, 1)
    return F.when(found != "", F.upper(found))


def order_lookup(
    messages: DataFrame, order_lines: DataFrame, prefix: str = S.CONFIRMATION_PREFIX, deduplicated: bool = False
) -> DataFrame:
    """Resolve shopper messages quoting a confirmation number to that order.

    The lines are first cut down by an equi join on (customer, number) to
    the requested orders, then summarised; no search over other orders.
    """
    requests = messages.where(
        (F.col("channel") == "shopper") & F.col("customer_id").isNotNull()
    ).select("message_id", "customer_id", quoted_confirmation(F.col("text"), prefix).alias("number")).where(
        F.col("number").isNotNull()
    )
    keyed = order_lines.withColumn("__key", F.upper(F.coalesce(F.col("confirmation_no"), F.col("order_id"))))
    wanted = requests.select("customer_id", F.col("number").alias("__key")).distinct()
    relevant = lines_of(keyed.join(wanted, ["customer_id", "__key"], "left_semi"), *LINE_COLUMNS, deduplicated=deduplicated)
    groups = order_groups(relevant).withColumn("__key", F.upper(F.col("confirmation_no")))
    matched = requests.join(
        groups, (requests.customer_id == groups.customer_id) & (requests.number == groups["__key"]), "left"
    )
    w = Window.partitionBy("message_id").orderBy(groups.confirmation_no.asc_nulls_last())
    one = matched.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
    return one.select(
        "message_id",
        F.col("number").alias("confirmation_no"),
        groups.confirmation_no.isNotNull().alias("found"),
        *[groups[c] for c in GROUP_COLUMNS],
    )


# ---------------------------------------------------------------- returns

RETURN_COLUMNS = [
    "order_id", "sale_order_id", "product_id", "product_name", "category", "customer_id", "quantity",
    "unit_price", "unit_cost", "total", "profit", "is_return", "manual", "ts", "confirmation_no",
    "delivery_date", "payment_method",
]


def _first_requests(return_requests: DataFrame) -> DataFrame:
    """The earliest request per order id, by (ts, request_id)."""
    return (
        return_requests.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("ts", "request_id")).alias("first"))
        .select("order_id", F.col("first.ts").alias("request_ts"), F.col("first.request_id").alias("request_id"))
    )


def book_returns(return_requests: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Reversal lines for the first request on each whole sale line."""
    first = _first_requests(return_requests)
    requested = order_lines.where(~F.col("is_return")).join(first.select("order_id"), "order_id", "left_semi")
    sales = distinct_lines(
        requested, "product_id", "product_name", "category", "customer_id", "quantity", "unit_price", "unit_cost", "total", "profit"
    )
    booked = sales.join(first, "order_id", "inner")
    new_id = F.concat(F.col("order_id"), F.lit("-R"))
    return booked.select(
        new_id.alias("order_id"),
        F.col("order_id").alias("sale_order_id"),
        "product_id", "product_name", "category", "customer_id", "quantity",
        money("unit_price").alias("unit_price"),
        money("unit_cost").alias("unit_cost"),
        (-money("total")).cast(MONEY_TYPE).alias("total"),
        (-money("profit")).cast(MONEY_TYPE).alias("profit"),
        F.lit(True).alias("is_return"),
        F.lit(False).alias("manual"),
        F.col("request_ts").alias("ts"),
        new_id.alias("confirmation_no"),
        F.lit(None).cast("timestamp").alias("delivery_date"),
        F.lit(None).cast("string").alias("payment_method"),
    )


def rejected_returns(return_requests: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Requests that book nothing, with the reason."""
    lines = distinct_lines(order_lines, "is_return")
    first = _first_requests(return_requests).select("request_id", F.lit(True).alias("__first"))
    r = return_requests.join(lines, "order_id", "left").join(first, "request_id", "left")
    reason = (
        F.when(F.col("order_id").isNull(), "missing_order_id")
        .when(F.col("is_return").isNull(), "unknown_order")
        .when(F.col("is_return"), "is_return_line")
        .when(F.col("__first").isNull(), "already_requested")
    )
    return r.select("request_id", "order_id", "ts", reason.alias("reason")).where(F.col("reason").isNotNull())


BOOK_RETURNS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
f AS (SELECT order_id, arg_min(ts, (ts, request_id)) AS ts FROM return_requests WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT l.order_id || '-R' AS order_id, l.order_id AS sale_order_id, product_id, product_name, category, customer_id, quantity,
  CAST(unit_price AS DECIMAL(18,2)) AS unit_price, CAST(unit_cost AS DECIMAL(18,2)) AS unit_cost,
  CAST(-CAST(total AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS total, CAST(-CAST(profit AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS profit,
  true AS is_return, false AS manual, f.ts AS ts, l.order_id || '-R' AS confirmation_no,
  CAST(NULL AS TIMESTAMPTZ) AS delivery_date, CAST(NULL AS VARCHAR) AS payment_method
FROM l JOIN f ON f.order_id = l.order_id WHERE NOT l.is_return
"""


def returns_by_reason(return_requests: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Booked returns per reason and category, and the share of sales value returned.

    Only requests that book a return count (the first request on a whole
    sale line); a missing reason is ``unspecified``. The share divides the
    returned value by the category's sales value.
    """
    sales = distinct_lines(order_lines, "is_return", "category", "quantity", "total").where(~F.col("is_return"))
    first = _first_requests(return_requests)
    reasons = return_requests.select("request_id", F.coalesce(F.col("reason"), F.lit("unspecified")).alias("reason"))
    booked = sales.join(first, "order_id", "inner").join(reasons, "request_id", "inner")
    per = booked.groupBy("reason", "category").agg(
        F.count("*").cast("long").alias("returns"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum(money("total")).alias("value"),
    )
    category_sales = sales.groupBy("category").agg(money_sum(money("total")).alias("__sales"))
    return per.join(category_sales, "category", "left").select(
        "reason", "category", "returns", "units", "value",
        F.try_divide(F.col("value").cast("double"), F.col("__sales").cast("double")).alias("share_of_sales"),
    )


RETURNS_BY_REASON_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE NOT is_return),
f AS (SELECT order_id, arg_min(request_id, (ts, request_id)) AS request_id FROM return_requests
      WHERE order_id IS NOT NULL GROUP BY order_id),
b AS (SELECT COALESCE(r.reason, 'unspecified') AS reason, l.category, l.quantity, CAST(l.total AS DECIMAL(18,2)) AS v
      FROM l JOIN f ON f.order_id = l.order_id JOIN return_requests r ON r.request_id = f.request_id),
c AS (SELECT category, SUM(CAST(total AS DECIMAL(18,2))) AS s FROM l GROUP BY category)
SELECT b.reason, b.category, CAST(COUNT(*) AS BIGINT) AS returns, CAST(SUM(b.quantity) AS BIGINT) AS units,
       CAST(SUM(b.v) AS DECIMAL(18,2)) AS value,
       CASE WHEN c.s <> 0 THEN CAST(SUM(b.v) AS DOUBLE) / CAST(c.s AS DOUBLE) END AS share_of_sales
FROM b LEFT JOIN c USING (category) GROUP BY b.reason, b.category, c.s
"""


ORDER_LOOKUP_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT customer_id, COALESCE(confirmation_no, order_id) AS confirmation_no, MIN(ts) AS first_ts,
        MIN(delivery_date) AS delivery_date, string_agg(product_name, ', ' ORDER BY order_id) AS items,
        CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total,
        MAX(payment_method) AS payment_method
      FROM l GROUP BY 1, 2),
r AS (SELECT message_id, customer_id,
        upper(NULLIF(regexp_extract(lower(regexp_replace(text, '^\\s+|\\s+$', '', 'g')), '\\b(ord-[a-z0-9]+)\\b', 1), ''))
          AS number
      FROM messages WHERE channel = 'shopper' AND customer_id IS NOT NULL),
q AS (SELECT * FROM r WHERE number IS NOT NULL),
j AS (SELECT q.message_id, q.number, g.*, row_number() OVER (PARTITION BY q.message_id ORDER BY g.confirmation_no) AS k
      FROM q LEFT JOIN g ON g.customer_id = q.customer_id AND upper(g.confirmation_no) = q.number)
SELECT message_id, number AS confirmation_no, confirmation_no IS NOT NULL AS found, first_ts, delivery_date, items,
       units, total, payment_method
FROM j WHERE k = 1
"""
