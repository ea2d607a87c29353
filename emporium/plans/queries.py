"""Each store job as a function of ``(spark, folder)``.

``folder`` holds the store's tables as ``<name>.parquet``. Every function
reads only the tables (and columns) its job needs and returns the job's
result as a DataFrame; nothing is collected to the driver. Parameters take
the store's defaults from :mod:`emporium.settings` and the operators.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import activity, affinity, attribution, carts, catalog, churn, cube, dashboard, inventory, messages, orders, pricing, quality, retention
from emporium.operators import customers as crm
from emporium.operators import price_history as prices
from emporium.operators import traffic
from emporium.session import fresh_folder
from emporium.sources.tables import read_table, read_typed, table_path


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- sales


# ---------------------------------------------------------------- catalogue


def product_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_lookup(_t(spark, folder, "products"), _t(spark, folder, "cart_events"))


def catalog_browse(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_browse(_t(spark, folder, "products"))


def product_search(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_search(_t(spark, folder, "products"))


def product_offers(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_offers(_t(spark, folder, "products"))


def categories(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.categories(_t(spark, folder, "products"))


def product_count(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_count(_t(spark, folder, "products"))


def product_page(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_page(_t(spark, folder, "products"))


def trending_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.trending_products(_t(spark, folder, "products"))


def flash_sale_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.flash_sale_products(_t(spark, folder, "products"))


def top_rated_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.top_rated_products(_t(spark, folder, "products"))


def browse_totals(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.browse_totals(_t(spark, folder, "products"))


def top_rated_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.top_rated_in_category(_t(spark, folder, "products"))


def restock_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.restock_candidates(_t(spark, folder, "products"))


def product_images(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_images(_t(spark, folder, "products"), _t(spark, folder, "image_pools"))


def sample_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sample_products(_t(spark, folder, "products"))


def sample_customers(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sample_customers(_t(spark, folder, "customers"))


def sample_promoted(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sample_promoted(_t(spark, folder, "products"))


# ---------------------------------------------------------------- inventory


def inventory_value(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.inventory_value(_t(spark, folder, "products"))


def inventory_status(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.inventory_status(_t(spark, folder, "products"))


def inventory_health(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.inventory_health(_t(spark, folder, "products"))


def stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.stock_ledger(
        _t(spark, folder, "products"), _t(spark, folder, "order_lines"), _t(spark, folder, "restocks")
    )


def kpi_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_snapshot(
        _t(spark, folder, "order_lines"), _t(spark, folder, "visits"), _t(spark, folder, "products")
    )


# ---------------------------------------------------------------- customers


def customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return crm.customer_lookup(_t(spark, folder, "customers"), _t(spark, folder, "messages"))


def customer_search(spark: SparkSession, folder: str) -> DataFrame:
    return crm.customer_search(_t(spark, folder, "customers"))


def customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return crm.customer_counts(_t(spark, folder, "customers"))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return crm.segment_summary(_t(spark, folder, "customers"))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return crm.top_customers(_t(spark, folder, "customers"))


def customer_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The rolled-up customers, upserted into a new snapshot and read back."""
    from emporium.sources.loaders import upsert_by_key

    rolled = crm.customer_rollup(_t(spark, folder, "customers"), _t(spark, folder, "order_lines"))
    target = fresh_folder(spark, "customers")
    path = upsert_by_key(spark, rolled, target, "customer_id")
    return spark.read.parquet(path).select(*rolled.columns)


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    return crm.inactive_customers(_t(spark, folder, "customers"), _t(spark, folder, "order_lines"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.customer_retention(_t(spark, folder, "customers"), _t(spark, folder, "order_lines"))


# ---------------------------------------------------------------- traffic


def build_traffic_log(spark: SparkSession, folder: str) -> DataFrame:
    """The traffic log, written as a table and read back."""
    log = traffic.build_traffic_log(_t(spark, folder, "visits"))
    target = fresh_folder(spark, "traffic_log")
    log.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*log.columns)


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.hourly_traffic(_t(spark, folder, "visits"))


def daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.daily_traffic(_t(spark, folder, "visits"))


def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_daily_visitors(_t(spark, folder, "visits"))


# ---------------------------------------------------------------- orders and carts


def delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    return orders.delivery_status(_t(spark, folder, "order_lines"))


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_history(_t(spark, folder, "order_lines"))


def order_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_lookup(_t(spark, folder, "messages"), _t(spark, folder, "order_lines"))


def book_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Booked return lines; also appended as order lines with stock restored. Rejected requests are stored beside them."""
    from emporium.plans.booking import commit_returns

    store = _fresh_store(spark, folder, with_customers=False)
    return commit_returns(spark, store, "returns", _t(spark, folder, "return_requests"), _t(spark, folder, "order_lines"))["booked"]


def cart_state(spark: SparkSession, folder: str) -> DataFrame:
    return carts.cart_state(_t(spark, folder, "cart_events"), _t(spark, folder, "products"))


def bulk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return carts.bulk_tiers(cart_state(spark, folder))


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    return carts.price_lines(cart_state(spark, folder), _t(spark, folder, "products"))


def price_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return carts.price_quotes(_t(spark, folder, "cart_events"), _t(spark, folder, "products"))


def cart_totals(spark: SparkSession, folder: str) -> DataFrame:
    return carts.cart_totals(price_lines(spark, folder))


def _fresh_store(spark: SparkSession, folder: str, with_customers: bool = True):
    """A new store folder loaded with the folder's catalogue (and customers)."""
    from emporium.plans.booking import Store
    from emporium.sources.loaders import load_catalog as load_products
    from emporium.sources.loaders import load_customers as load_people

    store = Store(fresh_folder(spark, "store"))
    load_products(spark, spark.read.parquet(table_path(folder, "products")), store.products)
    if with_customers:
        load_people(spark, spark.read.parquet(table_path(folder, "customers")), store.customers)
    return store


def book_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    """Booked checkout lines; also appended to the store's order lines, with stock
    lowered and customer totals updated. Carts that got nothing are stored beside them
    (see :mod:`emporium.plans.booking`)."""
    from emporium.plans.booking import commit_checkouts

    return commit_checkouts(spark, _fresh_store(spark, folder), "checkouts", _t(spark, folder, "cart_events"))["booked"]


def book_checkouts_commit(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines, products and customers of a store after all its checkouts were booked into it."""
    from emporium.plans.booking import commit_checkouts, store_rows
    from emporium.sources.loaders import ingest_order_lines as store_lines

    store = _fresh_store(spark, folder)
    store_lines(spark, _t(spark, folder, "order_lines"), store.order_lines)
    commit_checkouts(spark, store, "checkouts", _t(spark, folder, "cart_events"))
    return store_rows(spark, store)


def checkout_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return carts.checkout_receipts(_t(spark, folder, "cart_events"), _t(spark, folder, "products"))


def book_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Booked purchase requests; also appended as order lines with stock lowered."""
    from emporium.plans.booking import commit_sales

    requests = carts.sale_requests(_t(spark, folder, "order_lines"))
    return commit_sales(spark, _fresh_store(spark, folder, with_customers=False), "sales", requests)["booked"]


# ---------------------------------------------------------------- pricing


def product_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The edited catalogue, written as a new snapshot version and read back."""
    from emporium.sources.loaders import write_version

    updated = pricing.product_updates(_t(spark, folder, "products"), _t(spark, folder, "product_edits"))
    path = write_version(spark, updated, fresh_folder(spark, "products"))
    return spark.read.parquet(path).select(*updated.columns)


def price_adjust(spark: SparkSession, folder: str) -> DataFrame:
    """Nudged prices; the catalogue with them is written as a new snapshot version."""
    from emporium.sources.loaders import write_version

    target = fresh_folder(spark, "products")
    products = _t(spark, folder, "products")
    nudged = fresh_folder(spark, "price_adjust")
    pricing.price_adjust(products, _t(spark, folder, "price_nudges")).write.parquet(nudged)
    adjusted = spark.read.parquet(nudged)
    write_version(spark, pricing.with_prices(products, adjusted), target)
    return adjusted


def flash_sale_status(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.flash_sale_status(_t(spark, folder, "flash_starts"))


def flash_sale_checks(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.flash_sale_checks(_t(spark, folder, "order_lines"), flash_sale_status(spark, folder))


def flash_sale_board(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.flash_sale_board(_t(spark, folder, "products"), _t(spark, folder, "flash_starts"))


# ---------------------------------------------------------------- feed and checks


def activity_feed(spark: SparkSession, folder: str) -> DataFrame:
    lines = _t(spark, folder, "order_lines")
    recent = F.col("ts") >= activity.feed_begin(lines)
    events = activity.activity_events(lines.where(recent), _t(spark, folder, "restocks").where(recent), flash_sale_status(spark, folder))
    return activity.activity_feed(events)


def order_line_checks(spark: SparkSession, folder: str) -> DataFrame:
    """First broken rule per line; passing lines go to the order-line table, failing ones to quarantine."""
    from emporium.sources.loaders import write_order_line_checks

    checked = quality.checked_lines(_t(spark, folder, "order_lines"), _t(spark, folder, "products"))
    target = fresh_folder(spark, "order_line_checks")
    write_order_line_checks(spark, checked, f"{target}/order_lines", f"{target}/quarantine")
    passed = spark.read.parquet(f"{target}/order_lines").select("order_id", F.lit(None).cast("string").alias("rule"))
    failed = spark.read.parquet(f"{target}/quarantine").select("order_id", "rule")
    return passed.unionByName(failed)


# ---------------------------------------------------------------- messages

#: What the assistants say where no table has the answer.
REPLIES = {
    "help": "Name a report, a product or an order.",
    "greet": "Good day.",
    "shipping_policy": "See the delivery time and its price at checkout.",
    "return_policy": "Open the order to send something back.",
    "payment_policy": "Pick a way to pay at checkout.",
}
#: An example of a caller's own rules: channel, rule, pattern and reply.
REPLY_RULES = (
    ("shopper", "delivery", r"\btrack\b|\bdeliver", "It is on its way."),
    ("shopper", "returns", r"\breturn\b|\brefund\b", "Returns are free."),
    ("shopper", "order", r"\border", "See your orders."),
    ("admin", "stock", r"\bstock\b", "See the stock report."),
)


def custom_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Every message answered from a list of rules and replies."""
    return messages.custom_replies(_t(spark, folder, "messages"), REPLY_RULES, "Please ask something.", "Please rephrase.")


def admin_intents(spark: SparkSession, folder: str) -> DataFrame:
    return messages.admin_intents(_t(spark, folder, "messages"))


def shopper_intents(spark: SparkSession, folder: str) -> DataFrame:
    return messages.shopper_intents(_t(spark, folder, "messages"))


def message_slots(spark: SparkSession, folder: str) -> DataFrame:
    return messages.message_slots(_t(spark, folder, "messages"), _t(spark, folder, "products"), _t(spark, folder, "customers"))


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return messages.recommendations(
        _t(spark, folder, "messages"), _t(spark, folder, "products"), _t(spark, folder, "customers")
    )


def admin_answers(spark: SparkSession, folder: str) -> DataFrame:
    return messages.admin_answers(
        _t(spark, folder, "messages"), _t(spark, folder, "customers"), _t(spark, folder, "order_lines"),
        _t(spark, folder, "products"), _t(spark, folder, "visits"), replies=REPLIES,
    )


def shopper_answers(spark: SparkSession, folder: str) -> DataFrame:
    return messages.shopper_answers(
        _t(spark, folder, "messages"), _t(spark, folder, "customers"), _t(spark, folder, "order_lines"),
        _t(spark, folder, "products"), replies=REPLIES,
    )


def table_scan(spark: SparkSession, folder: str, table: str = "order_lines") -> DataFrame:
    """One table under its stored schema (money as decimals)."""
    return read_typed(spark, folder, table)


# ---------------------------------------------------------------- loads


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the catalogue into a new, empty products table."""
    from emporium.sources.loaders import load_catalog as load

    return load(spark, spark.read.parquet(table_path(folder, "products")), fresh_folder(spark, "products"))


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the customer snapshot into a new, empty customers table."""
    from emporium.sources.loaders import load_customers as load

    return load(spark, spark.read.parquet(table_path(folder, "customers")), fresh_folder(spark, "customers"))


def ingest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered order lines appended to a new order-line table."""
    from emporium.sources.loaders import ingest_order_lines as ingest

    return ingest(spark, spark.read.parquet(table_path(folder, "order_lines")), fresh_folder(spark, "order_lines"))


# ---------------------------------------------------------------- merchandising


def returns_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return orders.returns_by_reason(_t(spark, folder, "return_requests"), _t(spark, folder, "order_lines"))


def flash_sale_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.flash_sale_uplift(_t(spark, folder, "order_lines"), flash_sale_status(spark, folder))


def hourly_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.hourly_conversion(_t(spark, folder, "order_lines"), _t(spark, folder, "visits"))


def restock_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.restock_forecast(
        _t(spark, folder, "products"), _t(spark, folder, "order_lines"), _t(spark, folder, "restocks")
    )


def sales_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.sales_by_device(_t(spark, folder, "order_lines"), _t(spark, folder, "visits"))


def forget_customers(spark: SparkSession, folder: str, city: str = "Lindmoor") -> DataFrame:
    """What the store still holds about its customers after those of one city asked to be forgotten."""
    from emporium.plans import privacy

    tables = {name: _t(spark, folder, name) for name in privacy.ROW_IDS}
    ids = tables["customers"].where(F.col("city") == city).select("customer_id")
    return privacy.personal_rows(privacy.forget_customers(spark, tables, ids, fresh_folder(spark, "forget_customers")))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return cube.sales_cube(_t(spark, folder, "order_lines"), _t(spark, folder, "customers"))


# ---------------------------------------------------------------- recommendations and price history


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.bought_together(_t(spark, folder, "order_lines"))


def _price_steps(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_steps(_t(spark, folder, "products"), _t(spark, folder, "product_edits"), _t(spark, folder, "price_nudges"))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every price version of the catalogue, from its edits and nudges."""
    return prices.price_history(_t(spark, folder, "products"), _price_steps(spark, folder))


def price_realisation(spark: SparkSession, folder: str) -> DataFrame:
    """What sales gave away against the list price in force when they were made, per product and price version."""
    return prices.price_realisation(prices.priced_sales(_t(spark, folder, "order_lines"), price_history(spark, folder)))


def run_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every product after the whole period was replayed and booked into a store."""
    from emporium.plans.booking import commit_replay

    names = ("product_edits", "cart_events", "order_lines", "return_requests", "restocks")
    tables = {name: _t(spark, folder, name) for name in names}
    return commit_replay(spark, _fresh_store(spark, folder), "period", _price_steps(spark, folder), **tables)


def churn_risk(spark: SparkSession, folder: str, as_of: datetime = datetime(2026, 12, 25, tzinfo=timezone.utc)) -> DataFrame:
    return churn.churn_risk(_t(spark, folder, "customers"), _t(spark, folder, "order_lines"), as_of)
