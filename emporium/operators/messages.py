"""Labelling and answering tables of chat messages to the store assistants.

Admin and shopper messages are labelled with the first of an ordered list
of intent patterns, their parameters are extracted with regular
expressions, and each message is answered with typed rows of the report its
intent names: ``(message_id, intent, status, rank, item_id, label, detail,
amount, n)``, ``status`` being ``ok``, ``no_data`` or ``needs_input``. Every
message gets at least one row. Reports are computed once and joined to the
messages on intent. What a message asks for is found among the customers' and
products' own names, so no list of words to leave out is kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import settings as S
from emporium.functions.money import MONEY_TYPE, money, percent, take_percent
from emporium.functions.rules import availability, delivery_status
from emporium.functions.search import match_names, match_terms, named_terms, word_entries
from emporium.functions.text import is_blank, normalise, rx
from emporium.functions.timecols import completed_ticks, ts_lit
from emporium.operators import catalog, customers as crm, inventory, orders, sales
from emporium.session import fresh_folder
from emporium.sources.tables import distinct_by, distinct_lines

# Admin assistant intents, first match wins (Python-style regular expressions).
ADMIN_INTENTS = [
    ("help", r"\bhelp\b|\bwhat can you do\b|\bexamples?\b"),
    ("greet", r"\b(hi|hello|hey)\b"),
    ("inactive_customers", r"\binactive\b|\bat risk\b|\blapsed\b|\bchurn"),
    ("find_customer", r"\bfind\b|\blook ?up\b|\bsearch\b"),
    ("top_customers", r"\btop\b.*\bcustomers?\b|\bbest customers?\b|\bvips?\b"),
    ("segments", r"\bsegment"),
    ("customer_count", r"\bhow many customers?\b|\btotal customers?\b|\bcustomer count\b"),
    ("new_customers", r"\bnew customers?\b"),
    ("top_products", r"\btop\b.*\bproducts?\b|\bbest.?sell"),
    ("revenue_by_category", r"\bcategory\b|\bcategories\b"),
    ("inventory", r"\blow stock\b|\bout of stock\b|\brestock\b|\binventory\b"),
    ("aov", r"\baverage order\b|\baov\b"),
    ("profit", r"\bprofit\b"),
    ("revenue", r"\brevenue\b|\bsales\b"),
    ("orders", r"\border"),
    ("budget", r"\bbudget\b"),
]

# Shopper assistant intents, first match wins.
SHOPPER_INTENTS = [
    ("help", r"\bhelp\b|\bwhat can you do\b|\bexamples?\b"),
    ("greet", r"\b(hi|hello|hey)\b"),
    ("order_status", r"\btrack\b|\bwhere.?s my order\b|\border status\b|\bmy orders?\b|\bdelivery status\b"),
    ("shipping_policy", r"\bshipping\b|\bdelivery time\b|\bhow long.*deliver"),
    ("return_policy", r"\breturn\b|\brefund\b|\bexchange\b|\bcancel\b"),
    ("payment_policy", r"\bpayment\b|\bcash on delivery\b|\bcod\b|\bupi\b|\bcard\b|\bpaywell\b"),
    ("recommend", r"\brecommend\b|\bsuggest\b|\bwhat should i buy\b|\bdeals?\b|\boffers?\b|\bsales?\b|\btrending\b"),
    ("stock_and_price", r"\bin stock\b|\bavailable\b|\bhow much\b|\bprice of\b|\bcost of\b|\bdo you have\b|\bstock\b"),
]

DEALS_PATTERN = r"\bsales?\b|\bdeals?\b|\boffers?\b|\bflash\b"
TRENDING_PATTERN = r"\btrending\b"

ANSWER_COLUMNS = ["message_id", "intent", "status", "rank", "item_id", "label", "detail", "amount", "n"]


def label(text: Column, rules) -> Column:
    """The first intent whose pattern matches the normalised text."""
    t = normalise(text)
    expr = None
    for intent, pattern in rules:
        expr = (F.when if expr is None else expr.when)(t.rlike(rx(pattern)), F.lit(intent))
    return F.when(is_blank(text), F.lit("empty")).otherwise(expr.otherwise(F.lit("fallback")))


def _channel(messages: DataFrame, channel: str) -> DataFrame:
    return distinct_by(messages, "message_id", "channel", "customer_id", "ts", "text").where(F.col("channel") == channel)


def admin_intents(messages: DataFrame, rules=ADMIN_INTENTS) -> DataFrame:
    return _channel(messages, "admin").select("message_id", label(F.col("text"), rules).alias("intent"))


def shopper_intents(messages: DataFrame, rules=SHOPPER_INTENTS) -> DataFrame:
    return _channel(messages, "shopper").select("message_id", label(F.col("text"), rules).alias("intent"))


def custom_replies(messages: DataFrame, rules: Sequence[tuple[str, str, str, str]], empty: str, fallback: str) -> DataFrame:
    """Answer every message with the reply of the first rule of its channel whose pattern it matches.

    ``rules`` holds ``(channel, rule, pattern, reply)`` in order. Texts without
    anything but white space get ``empty``, and those that no rule fits
    ``fallback``.
    """
    m = distinct_by(messages, "message_id", "channel", "text")
    text, chosen = normalise(F.col("text")), lambda rule, reply: F.struct(F.lit(rule).alias("rule"), F.lit(reply).alias("reply"))
    answer = F.when(is_blank(F.col("text")), chosen("empty", empty))
    for channel, rule, pattern, reply in rules:
        answer = answer.when((F.col("channel") == channel) & text.rlike(rx(pattern)), chosen(rule, reply))
    return m.select("message_id", answer.otherwise(chosen("fallback", fallback)).alias("answer")).select("message_id", "answer.*")


# ---------------------------------------------------------------- slots


def top_n(text: Column, default: int = 5, low: int = 1, high: int = 20) -> Column:
    """Digits after "top" and white space, clamped to ``low..high``."""
    digits = F.regexp_extract(normalise(text), rx(r"top\s+(\d+)"), 1)
    trimmed = F.regexp_replace(digits, r"^0+(?=\d)", "")
    value = F.when(digits == "", F.lit(default)).when(F.length(trimmed) > 9, F.lit(high)).otherwise(
        trimmed.try_cast("int")
    )
    return F.least(F.lit(high), F.greatest(F.lit(low), F.coalesce(value, F.lit(high)))).cast("int")


#: Where a message's words may come from: what customers and products are called.
CUSTOMER_NAMES = ("name", "customer_id", "city")
PRODUCT_NAMES = ("name", "brand", "category")


def recommend_mode(text: Column) -> Column:
    t = normalise(text)
    return F.when(t.rlike(rx(DEALS_PATTERN)), "deals").when(t.rlike(rx(TRENDING_PATTERN)), "trending").otherwise(
        "top_rated"
    )


def named_categories(texts: DataFrame, products: DataFrame) -> DataFrame:
    """``(message_id, category)``: the first category (ascending) named in the text.

    Category names are matched as lower-case substrings through the anchored
    trigram join, so neither side is broadcast without a bound.
    """
    cats = products.select(F.col("category").alias("__cat")).distinct()
    t = texts.select("message_id", normalise(F.col("text")).alias("__t"))

    def occurs(cat: Column) -> Column:
        return F.instr(F.col("__t"), F.lower(cat)) > 0

    hits = match_terms(cats, "__cat", t, "message_id", ["__t"], occurs)
    return hits.groupBy("message_id").agg(F.min("__term").alias("category"))


def message_slots(messages: DataFrame, products: DataFrame, customers: DataFrame, prefix: str = S.CONFIRMATION_PREFIX) -> DataFrame:
    """Parameters of every message, by channel: top-N, terms, number, category, mode.

    A term is what the message says of some customer's or product's own name;
    it is empty when it names none.
    """
    m = distinct_by(messages, "message_id", "channel", "customer_id", "ts", "text")
    admin = m.where(F.col("channel") == "admin")
    shopper = m.where(F.col("channel") == "shopper")
    t = F.col("text")
    # One side or the other grows with the messages, however well it packs: joined by sorting, never broadcast.
    named = lambda asked, rows, names: asked.join(
        named_terms(asked, "message_id", "text", word_entries(rows, names)).hint("merge"), "message_id", "left")
    a = named(admin, customers, CUSTOMER_NAMES).select(
        "message_id", "channel", label(t, ADMIN_INTENTS).alias("intent"),
        top_n(t).alias("top_n"), F.coalesce("term", F.lit("")).alias("customer_term"),
        F.lit(None).cast("string").alias("product_term"), F.lit(None).cast("string").alias("confirmation_no"),
        F.lit(None).cast("string").alias("mode"), "text",
    )
    s = named(shopper, products, PRODUCT_NAMES).select(
        "message_id", "channel", label(t, SHOPPER_INTENTS).alias("intent"),
        F.lit(None).cast("int").alias("top_n"), F.lit(None).cast("string").alias("customer_term"),
        F.coalesce("term", F.lit("")).alias("product_term"), orders.quoted_confirmation(t, prefix).alias("confirmation_no"),
        recommend_mode(t).alias("mode"), "text",
    )
    cats = named_categories(shopper, products)
    s = s.join(cats.hint("merge"), "message_id", "left")
    a = a.withColumn("category", F.lit(None).cast("string"))
    cols = ["message_id", "channel", "intent", "top_n", "customer_term", "product_term", "confirmation_no", "category", "mode"]
    return a.select(*cols).unionByName(s.select(*cols))


# ---------------------------------------------------------------- recommendations


def recommendation_lists(products: DataFrame, size: int = 5) -> DataFrame:
    """``(mode, category, rank, id)``: deals, trending, top rated per category and overall."""
    deals = catalog.flash_sale_products(products, size).select(
        F.lit("deals").alias("mode"), F.lit(None).cast("string").alias("category"), "rank", "id")
    trending = catalog.trending_products(products, size).select(
        F.lit("trending").alias("mode"), F.lit(None).cast("string").alias("category"), "rank", "id")
    per_cat = catalog.top_rated_products(products, size).select(
        F.lit("top_rated").alias("mode"), "category", "rank", "id")
    overall = catalog._ranked(
        products.where(F.col("quantity") > 0), catalog._rating_order(), size, ["id"]
    ).select(F.lit("top_rated").alias("mode"), F.lit(None).cast("string").alias("category"), "rank", "id")
    return deals.unionByName(trending).unionByName(per_cat).unionByName(overall)


def recommendations(messages: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Five products for every shopper message asking for recommendations."""
    shopper = _channel(messages, "shopper").withColumn("intent", label(F.col("text"), SHOPPER_INTENTS))
    req = shopper.where(F.col("intent") == "recommend")
    cats = named_categories(req, products)
    req = req.join(cats, "message_id", "left").select(
        "message_id", "customer_id", recommend_mode(F.col("text")).alias("mode"), "category"
    )
    lists = recommendation_lists(products)
    key_cat = F.when(F.col("mode") == "top_rated", F.col("category"))
    keyed = req.withColumn("__cat", key_cat)
    hit = keyed.join(
        lists.withColumnRenamed("mode", "__mode").withColumnRenamed("category", "__lcat"),
        (F.col("mode") == F.col("__mode")) & F.col("__cat").eqNullSafe(F.col("__lcat")),
        "inner",
    ).select("message_id", "customer_id", "mode", "rank", "id")
    missing = keyed.join(hit.select("message_id").distinct(), "message_id", "left_anti")
    fallback_list = lists.where((F.col("mode") == "top_rated") & F.col("category").isNull()).agg(
        F.collect_list(F.struct("rank", "id")).alias("picks")
    )
    # The overall list holds at most five products; each request unpacks it.
    fallback = missing.select(
        "message_id", "customer_id", "mode", F.explode(fallback_list.scalar()).alias("pick")
    ).select("message_id", "customer_id", "mode", F.col("pick.rank").alias("rank"), F.col("pick.id").alias("id"))
    picked = hit.unionByName(fallback)
    seg = customers.select("customer_id", "segment")
    return picked.join(seg, "customer_id", "left").select(
        "message_id", "mode", F.col("rank").cast("int").alias("rank"), "id", "segment"
    )


# ---------------------------------------------------------------- answers


def _rows(df: DataFrame, intent: str, **cols) -> DataFrame:
    """A report as answer rows of ``intent`` (missing answer columns are null)."""
    spec = {
        "rank": F.lit(None).cast("int"), "item_id": F.lit(None).cast("string"), "label": F.lit(None).cast("string"),
        "detail": F.lit(None).cast("string"), "amount": F.lit(None).cast(MONEY_TYPE), "n": F.lit(None).cast("long"),
    }
    spec.update(cols)
    return df.select(
        F.lit(intent).alias("intent"),
        spec["rank"].cast("int").alias("rank"), spec["item_id"].cast("string").alias("item_id"),
        spec["label"].cast("string").alias("label"), spec["detail"].cast("string").alias("detail"),
        spec["amount"].cast(MONEY_TYPE).alias("amount"), spec["n"].cast("long").alias("n"),
    )


def _fixed(spark: SparkSession, texts: Mapping[str, str]) -> DataFrame:
    rows = [(k, v) for k, v in texts.items()]
    df = spark.createDataFrame(rows, "intent string, detail string")
    return df.select(
        "intent", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("item_id"),
        F.lit(None).cast("string").alias("label"), "detail", F.lit(None).cast(MONEY_TYPE).alias("amount"),
        F.lit(None).cast("long").alias("n"),
    )


# Order-line columns the admin reports use; the lines are de-duplicated once.
REPORT_LINE_COLUMNS = ("is_return", "total", "unit_cost", "quantity", "ts", "category", "product_name", "customer_id")


def admin_reports(
    customers: DataFrame, order_lines: DataFrame, products: DataFrame, visits: DataFrame,
    origin: datetime = S.ORIGIN, as_of: datetime = S.AS_OF, top_max: int = 20, deduplicated: bool = False,
) -> DataFrame:
    """Every admin report as answer rows keyed by intent, computed once.

    The order lines are reduced to one row per id once, and every
    order-line figure (revenue, profit, expenses, budget, orders, average
    order value) comes from one aggregate over them.
    """
    lines = order_lines if deduplicated else distinct_lines(order_lines, *REPORT_LINE_COLUMNS)
    totals = sales.pnl_totals(lines, as_of, deduplicated=True)
    expenses = F.lit(sales.expenses_for(completed_ticks(origin, as_of))).cast(MONEY_TYPE)
    revenue = F.col("S") + F.col("R")
    gross = revenue - (F.col("C") - F.col("RC"))
    net = gross - expenses
    figures = F.array(*[
        F.struct(F.lit(intent).alias("intent"), F.lit(name).alias("label"), value.cast(MONEY_TYPE).alias("amount"),
                 F.lit(None).cast("long").alias("n"))
        for intent, name, value in (
            ("profit", "net_profit", net), ("profit", "expenses", expenses), ("revenue", "revenue", revenue),
            ("revenue", "gross_profit", gross), ("budget", "budget", net + F.lit(S.OPENING_BUDGET)),
            ("aov", "aov", sales.div_half_up(revenue, F.col("n_sales"))),
        )
    ] + [F.struct(F.lit("orders").alias("intent"), F.lit("orders").alias("label"),
                  F.lit(None).cast(MONEY_TYPE).alias("amount"), F.col("n_sales").alias("n"))])
    money_rows = totals.select(F.inline(figures)).where(F.col("amount").isNotNull() | F.col("n").isNotNull())
    money_rows = money_rows.select(
        "intent", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("item_id"), "label",
        F.lit(None).cast("string").alias("detail"), "amount", "n",
    )
    counts = crm.customer_counts(customers)
    seg = crm.segment_summary(customers)
    status = inventory.inventory_status(products)
    health = inventory.inventory_health(products)
    today = (as_of - timedelta(microseconds=1)).astimezone(timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    v = visits.where((F.col("ts") >= ts_lit(today)) & (F.col("ts") < ts_lit(today + timedelta(days=1)))).select("visit_id").distinct()
    parts = [
        money_rows,
        _rows(crm.top_customers(customers, top_max), "top_customers", rank=F.col("rank"), item_id=F.col("customer_id"),
              label=F.col("name"), detail=F.col("segment"), amount=money("total_spent"), n=F.col("total_orders")),
        _rows(seg, "segments", rank=F.col("rank"), label=F.col("segment"), amount=F.col("spend"), n=F.col("customers")),
        _rows(counts, "customer_count", label=F.lit("customers"), n=F.col("n_customers")),
        _rows(seg, "customer_count", rank=F.col("rank"), label=F.col("segment"), n=F.col("customers")),
        _rows(counts, "new_customers", label=F.lit("New"), n=F.col("n_new")),
        _rows(sales.top_products(lines, top_max, deduplicated=True), "top_products", rank=F.col("rank"),
              label=F.col("product_name"), amount=F.col("revenue"), n=F.col("units")),
        _rows(sales.revenue_by_category(lines, deduplicated=True).where(F.col("rank") <= 8), "revenue_by_category",
              rank=F.col("rank"), label=F.col("category"), amount=F.col("revenue")),
        _rows(status, "inventory", label=F.col("status"), n=F.col("products")),
        _rows(health, "inventory", label=F.lit("health_pct"), detail=F.col("label"), amount=F.col("health_pct")),
        _rows(v.agg(F.count("*").alias("c")), "orders", label=F.lit("visitors_today"), n=F.col("c")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _finish(answers: DataFrame, labelled: DataFrame) -> DataFrame:
    """Give every message at least one row: ``no_data`` when its report is empty.

    One outer join, so that the answers are worked out once.
    """
    missing = F.when(F.col("intent") == "empty", "needs_input").otherwise("no_data")
    answered = labelled.select("message_id", "intent").join(answers.select(*ANSWER_COLUMNS).drop("intent"), "message_id", "left")
    return answered.withColumn("status", F.coalesce("status", missing)).select(*ANSWER_COLUMNS)


def admin_answers(
    messages: DataFrame, customers: DataFrame, order_lines: DataFrame, products: DataFrame, visits: DataFrame,
    as_of: datetime = datetime(2026, 12, 31, tzinfo=S.ORIGIN.tzinfo), replies: Mapping[str, str] = MappingProxyType({}),
) -> DataFrame:
    """Answer rows for every admin message; ``replies`` has the texts for intents that no report answers."""
    adm = _channel(messages, "admin")
    t = F.col("text")
    labelled = adm.select("message_id", "text", label(t, ADMIN_INTENTS).alias("intent"), top_n(t).alias("top_n"))
    lines = distinct_lines(order_lines, *REPORT_LINE_COLUMNS)
    reports = admin_reports(customers, lines, products, visits, deduplicated=True).unionByName(_fixed(customers.sparkSession, replies))
    ranked = {"top_customers", "top_products"}
    general = labelled.where(~F.col("intent").isin("find_customer", "inactive_customers")).join(reports, "intent", "inner")
    general = general.where(~F.col("intent").isin(*ranked) | (F.col("rank") <= F.col("top_n")))
    general = general.withColumn("status", F.lit("ok"))

    inactive = crm.inactive_customers(customers, lines, as_of, deduplicated=True)
    idle = labelled.where(F.col("intent") == "inactive_customers").join(
        _rows(inactive, "inactive_customers", rank=F.col("rank"), item_id=F.col("customer_id"), label=F.col("name"),
              detail=F.concat(F.lit("inactive: "), F.col("n_inactive").cast("string")), n=F.col("idle_days")),
        "intent", "inner",
    ).withColumn("status", F.lit("ok"))

    finds = labelled.where(F.col("intent") == "find_customer")
    spending = [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()]
    finds, best = match_names(finds, "message_id", "text", customers, "customer_id", CUSTOMER_NAMES, spending, 5)
    per_term = best.groupBy("__term").agg(
        F.min_by(F.struct("customer_id", "name", "city", "segment", "total_spent"), F.col("__r")).alias("b"),
        F.count("*").alias("c"),
    )
    found = finds.join(per_term, finds.term == per_term["__term"], "inner").select(
        "message_id", "intent", F.lit("ok").alias("status"), F.lit(1).alias("rank"),
        F.col("b.customer_id").alias("item_id"), F.col("b.name").alias("label"),
        F.concat_ws(" | ", F.col("b.segment"), F.col("b.city")).alias("detail"),
        money("b.total_spent").alias("amount"), (F.col("c") - 1).cast("long").alias("n"),
    )
    answers = general.select(*ANSWER_COLUMNS).unionByName(idle.select(*ANSWER_COLUMNS)).unionByName(found)
    return _finish(answers, labelled)


def _lines_of_customers(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """The order lines of the given customers, one row per id, stored once for all reports that read them."""
    wanted = customers.where("customer_id is not null").distinct()
    lines = distinct_lines(order_lines.join(wanted, "customer_id", "left_semi"), *orders.LINE_COLUMNS)
    path = fresh_folder(order_lines.sparkSession, "asked-lines")
    lines.write.parquet(path)
    return order_lines.sparkSession.read.schema(lines.schema).parquet(path)


def shopper_answers(
    messages: DataFrame, customers: DataFrame, order_lines: DataFrame, products: DataFrame,
    prefix: str = S.CONFIRMATION_PREFIX, replies: Mapping[str, str] = MappingProxyType({}),
) -> DataFrame:
    """Answer rows for every shopper message.

    Order questions answer from the sender's own orders, with delivery status
    as of the message time; product questions with the three products that hold
    most of the message's words, best rated first, and their offers; policies,
    help and greetings with the caller's ``replies``.
    """
    shop = _channel(messages, "shopper")
    t = F.col("text")
    labelled = shop.select("message_id", "customer_id", "ts", "text", label(t, SHOPPER_INTENTS).alias("intent"))
    spark = messages.sparkSession
    fixed = labelled.join(_fixed(spark, replies), "intent", "inner").withColumn("status", F.lit("ok"))

    # Orders: a quoted number resolves that order, otherwise the five latest.
    status_q = labelled.where(F.col("intent") == "order_status").withColumn(
        "number", orders.quoted_confirmation(t, prefix)
    )
    quoted = status_q.where(F.col("number").isNotNull())
    lines = _lines_of_customers(order_lines, status_q.select("customer_id"))
    looked = orders.order_lookup(quoted.select("message_id", F.lit("shopper").alias("channel"), "customer_id", "text"),
                                 lines, prefix, deduplicated=True)
    looked = looked.join(quoted.select("message_id", "ts"), "message_id").select(
        "message_id", F.lit("order_status").alias("intent"),
        F.when(F.col("found"), "ok").otherwise("no_data").alias("status"),
        F.lit(1).alias("rank"), "confirmation_no",
        F.col("items").alias("label"),
        F.when(F.col("found"), delivery_status(F.col("first_ts"), F.col("delivery_date"), F.col("ts"))).alias("detail"),
        F.col("total").alias("amount"), F.col("units").alias("n"),
    ).withColumnRenamed("confirmation_no", "item_id")
    unquoted = status_q.where(F.col("number").isNull() & F.col("customer_id").isNotNull())
    history = orders.order_history(
        lines.join(unquoted.select("customer_id").distinct(), "customer_id", "left_semi"), deduplicated=True
    )
    mine = unquoted.join(history, "customer_id", "inner").select(
        "message_id", F.lit("order_status").alias("intent"), F.lit("ok").alias("status"), "rank",
        F.col("confirmation_no").alias("item_id"), F.col("items").alias("label"),
        delivery_status(F.col("first_ts"), F.col("delivery_date"), F.col("ts")).alias("detail"),
        F.col("total").alias("amount"), F.col("units").alias("n"),
    )

    recs = recommendations(messages, products, customers).join(
        products.select(F.col("id"), "name", "selling_price", "discount"), "id", "inner"
    ).select(
        "message_id", F.lit("recommend").alias("intent"), F.lit("ok").alias("status"), "rank",
        F.col("id").alias("item_id"), F.col("name").alias("label"),
        F.concat_ws(" | ", F.col("mode"), F.col("segment")).alias("detail"),
        take_percent(money("selling_price"), percent("discount")).alias("amount"), F.lit(None).cast("long").alias("n"),
    )

    asks = labelled.where(F.col("intent") == "stock_and_price")
    rated = [F.col("rating").desc_nulls_last(), F.col("id").asc()]
    asks, top3 = match_names(asks, "message_id", "text", products, "id", PRODUCT_NAMES, rated, 3)
    blank = asks.where(F.col("term").isNull()).select(
        "message_id", "intent", F.lit("needs_input").alias("status"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("item_id"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("string").alias("detail"), F.lit(None).cast(MONEY_TYPE).alias("amount"),
        F.lit(None).cast("long").alias("n"),
    )
    offers = asks.join(top3, asks.term == top3["__term"], "inner").select(
        "message_id", "intent", F.lit("ok").alias("status"), F.col("__r").cast("int").alias("rank"),
        F.col("id").alias("item_id"), F.col("name").alias("label"),
        availability(F.col("quantity")).alias("detail"),
        take_percent(money("selling_price"), percent("discount")).alias("amount"),
        F.col("quantity").cast("long").alias("n"),
    )
    answers = (
        fixed.select(*ANSWER_COLUMNS).unionByName(looked.select(*ANSWER_COLUMNS)).unionByName(mine)
        .unionByName(recs).unionByName(blank).unionByName(offers)
    )
    return _finish(answers, labelled.select("message_id", "intent"))


# Unicode white space for DuckDB's regular expressions, whose \\s is ASCII only.
_SQL_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _intents_sql(channel: str, rules) -> str:
    cases = "\n".join(
        f"    WHEN regexp_matches(t, '(?s){pattern}') THEN '{intent}'" for intent, pattern in rules
    )
    return f"""
WITH m AS (SELECT message_id, lower(regexp_replace(text, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g')) AS t
           FROM messages WHERE channel = '{channel}')
SELECT message_id, CASE WHEN t IS NULL OR t = '' THEN 'empty'
{cases}
    ELSE 'fallback' END AS intent
FROM m
"""


ADMIN_INTENTS_SQL = _intents_sql("admin", ADMIN_INTENTS)
SHOPPER_INTENTS_SQL = _intents_sql("shopper", SHOPPER_INTENTS)


def _shopper_labels_sql() -> str:
    cases = "\n".join(
        f"    WHEN regexp_matches(t, '(?s){pattern}') THEN '{intent}'" for intent, pattern in SHOPPER_INTENTS
    )
    return f"""m AS (SELECT message_id, customer_id,
                lower(regexp_replace(text, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g')) AS t
         FROM messages WHERE channel = 'shopper'),
lab AS (SELECT *, CASE WHEN t IS NULL OR t = '' THEN 'empty'
{cases}
    ELSE 'fallback' END AS intent FROM m)"""


RECOMMENDATIONS_SQL = "WITH " + _shopper_labels_sql() + """,
cats AS (SELECT DISTINCT category FROM products),
req AS (SELECT message_id, customer_id,
          CASE WHEN regexp_matches(t, '(?s)\\bsales?\\b|\\bdeals?\\b|\\boffers?\\b|\\bflash\\b') THEN 'deals'
               WHEN regexp_matches(t, '(?s)\\btrending\\b') THEN 'trending' ELSE 'top_rated' END AS mode,
          (SELECT min(c.category) FROM cats c WHERE contains(lab.t, lower(c.category))) AS category
        FROM lab WHERE intent = 'recommend'),
instock AS (SELECT * FROM products WHERE quantity > 0),
lists AS (
  SELECT 'deals' AS mode, CAST(NULL AS VARCHAR) AS category, id,
         row_number() OVER (ORDER BY discount DESC NULLS LAST, id) AS rank FROM instock WHERE flash_sale
  UNION ALL SELECT 'trending', NULL, id, row_number() OVER (ORDER BY rating DESC NULLS LAST, id) FROM instock WHERE trending
  UNION ALL SELECT 'top_rated', category, id,
         row_number() OVER (PARTITION BY category ORDER BY rating DESC NULLS LAST, id) FROM instock
  UNION ALL SELECT 'top_rated', NULL, id, row_number() OVER (ORDER BY rating DESC NULLS LAST, id) FROM instock),
top5 AS (SELECT * FROM lists WHERE rank <= 5),
hit AS (SELECT r.message_id, r.customer_id, r.mode, l.rank, l.id FROM req r JOIN top5 l
        ON l.mode = r.mode AND l.category IS NOT DISTINCT FROM (CASE WHEN r.mode = 'top_rated' THEN r.category END)),
miss AS (SELECT r.* FROM req r WHERE r.message_id NOT IN (SELECT message_id FROM hit)),
fb AS (SELECT m.message_id, m.customer_id, m.mode, l.rank, l.id FROM miss m
       JOIN top5 l ON l.mode = 'top_rated' AND l.category IS NULL),
picked AS (SELECT * FROM hit UNION ALL SELECT * FROM fb)
SELECT p.message_id, p.mode, CAST(p.rank AS INTEGER) AS rank, p.id, c.segment
FROM picked p LEFT JOIN customers c ON c.customer_id = p.customer_id
"""
