"""The store's whole period replayed from its events.

Checkouts and purchases are served from the stock and at the price of their
moment, returns bring back what was really booked, and restocks and admin edits
move the stock in between. Only events that the store supplies take part.

Stock is a running balance that never falls below zero, scanned hour by hour in
parallel. What a return brings back depends on the balance at the time of its
sale; it is first taken to be all that the buyer wanted. Products for which that
proves wrong are scanned again with what was booked, until nothing changes. Every
scan settles at least the next return of each product for good, so the outcome is
that of one step after the other. Stock does not depend on prices (see
:mod:`emporium.operators.price_history`), so the settled events are priced last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.money import MONEY_TYPE, money, money_sum, unit_price
from emporium.functions.scan import clamped_balance, last_known
from emporium.functions.timecols import utc_hour_index
from emporium.operators import carts
from emporium.operators.price_history import EDIT
from emporium.session import fresh_folder

#: Between edits and nudges, events of one product at one time take place in this order.
CHECKOUT, SALE, RETURN, RESTOCK = 1, 2, 3, 4
#: More units than any product has: taking them away leaves nothing.
ALL_UNITS = 1 << 36

_ORDER = ["ts", "kind", "n", "s", "step"]
_EVENT = f"""id string, ts timestamp, kind int, n long, s string, step int, delta long, wanted long, customer_id string,
payment_method string, eta_minutes int, returned_at timestamp, selling_price {MONEY_TYPE}, cost_price {MONEY_TYPE}, discount decimal(5,2)"""


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` worked out once for all their readers."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _events(products: DataFrame, folder: str, **tables: DataFrame) -> DataFrame:
    """Everything that happens to the products, in one table; what several steps read is kept in ``folder``."""
    empty = products.sparkSession.createDataFrame([], _EVENT)
    add = lambda events, rows: events.unionByName(rows, allowMissingColumns=True)
    held = carts.cart_state(tables["cart_events"], products).where("checked_out")
    checkouts = held.join(carts.first_checkouts(tables["cart_events"]), "cart_id").select(
        F.col("product_id").alias("id"), F.col("checkout_ts").alias("ts"), F.lit(CHECKOUT).alias("kind"), F.col("cart_id").alias("n"),
        F.col("quantity").cast("long").alias("wanted"), "customer_id", "payment_method", "eta_minutes")
    requests = _stored(carts.sale_requests(tables["order_lines"]), f"{folder}/requests")
    asked = tables["return_requests"].select(F.col("order_id").alias("request_id"), "request_id", "ts")
    asked = asked.toDF("request_id", "return_id", "return_ts").join(requests.select("request_id", "ts"), "request_id").where("return_ts >= ts")
    first = asked.groupBy("request_id").agg(F.min(F.struct("return_ts", "return_id")).alias("r")).select("request_id", "r.*")
    # A sale that was returned is two events.
    kinds = F.when(F.col("return_ts").isNull(), F.array(F.lit(SALE))).otherwise(F.array(F.lit(SALE), F.lit(RETURN)))
    wanted, back = F.greatest(F.col("quantity"), F.lit(0)).cast("long"), F.col("kind") == RETURN
    sales = requests.join(first, "request_id", "left").withColumn("kind", F.explode(kinds)).select(
        F.col("product_id").alias("id"), F.when(back, F.col("return_ts")).otherwise(F.col("ts")).alias("ts"), "kind", F.when(back, F.col("return_id")).alias("n"),
        F.col("request_id").alias("s"), F.when(back, wanted).alias("delta"), F.when(~back, wanted).alias("wanted"),
        F.when(~back, F.col("customer_id")).alias("customer_id"), F.when(~back, F.col("return_ts")).alias("returned_at"))
    restocks = tables["restocks"].select(
        F.col("product_id").alias("id"), "ts", F.lit(RESTOCK).alias("kind"), F.col("restock_id").alias("n"), F.coalesce("units", F.lit(0)).cast("long").alias("delta"))
    counts = tables["product_edits"].where("quantity is not null").select(
        F.col("product_id").alias("id"), "ts", F.lit(EDIT).alias("kind"), F.col("edit_id").alias("n"),
        F.posexplode(F.array(F.lit(-ALL_UNITS), F.greatest("quantity", F.lit(0)).cast("long"))).alias("step", "delta"))
    events = empty
    for rows in (checkouts, sales, restocks, counts, tables["steps"]):
        events = add(events, rows)
    zero = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "step")}
    dated = events.where("ts is not null").select(*[zero.get(c, F.col(c)) for c in events.columns])
    return _stored(dated.fillna("", ["s"]), f"{folder}/happened")


def _scanned(events: DataFrame, opening: DataFrame) -> DataFrame:
    """``stock`` after each event of a known product and the units ``booked`` by it."""
    moves = events.withColumn("delta", F.coalesce(-F.col("wanted"), "delta", F.lit(0)))
    order, hour = [F.col(c) for c in _ORDER], utc_hour_index(F.col("ts"))
    moved = clamped_balance(moves, ["id"], order, "delta", "opening", hour, "stock", "before", openings=opening)
    return moved.withColumn("booked", F.when(F.col("wanted").isNotNull(), F.least("wanted", "before")))


def replayed(products: DataFrame, steps: DataFrame, product_edits: DataFrame, cart_events: DataFrame, order_lines: DataFrame,
             return_requests: DataFrame, restocks: DataFrame) -> DataFrame:
    """All events with the ``stock`` they left, the units ``booked`` and the price, cost and discount of their moment.

    ``steps`` are the :func:`~emporium.operators.price_history.price_steps`.
    Events of unknown products or without a time are left out. A return counts if it names a sale
    made before, and only the first one of each sale.
    """
    spark = products.sparkSession
    folder = fresh_folder(spark, "replay")
    opening = products.select("id", F.greatest("quantity", F.lit(0)).cast("long").alias("opening"), money("selling_price").alias("selling_price"),
                              money("cost_price").alias("cost_price"), F.col("discount").cast("decimal(5,2)").alias("discount"))
    todo = _events(products, folder, steps=steps, product_edits=product_edits, cart_events=cart_events, order_lines=order_lines,
                   return_requests=return_requests, restocks=restocks)
    settled, turn = None, 0
    while True:
        now = _stored(_scanned(todo, opening), f"{folder}/scan-{turn}")
        returned = now.where(F.col("returned_at").isNotNull() | (F.col("kind") == RETURN)).groupBy("id", "s").agg(
            F.max(F.when(F.col("kind") == SALE, F.col("booked"))).alias("really"), F.max(F.when(F.col("kind") == RETURN, F.col("delta"))).alias("taken"))
        wrong = _stored(returned.where("taken != really").select("id", "s", "really"), f"{folder}/wrong-{turn}")
        ids, done = wrong.select("id").distinct(), wrong.isEmpty()
        right = now if done else now.join(ids, "id", "left_anti")
        settled = right if settled is None else settled.unionByName(right)
        if done:
            break
        again = now.drop("stock", "before", "booked").join(ids, "id", "left_semi")
        again = again.join(wrong.withColumn("kind", F.lit(RETURN)), ["id", "s", "kind"], "left")
        todo = _stored(again.withColumn("delta", F.coalesce("really", "delta")).drop("really"), f"{folder}/again-{turn}")
        turn += 1
    return last_known(settled, ["id"], [F.col(c) for c in _ORDER], ["selling_price", "cost_price", "discount"], utc_hour_index(F.col("ts")), start=opening)


def bookings(events: DataFrame) -> DataFrame:
    """What the replay sold, one row per product of a checkout and per purchase, priced as of its moment."""
    sold = events.where("booked > 0")
    discounted = unit_price(F.col("selling_price"), F.col("discount"), F.col("booked"))
    price = F.when(F.col("kind") == CHECKOUT, discounted).otherwise(unit_price(F.col("selling_price"), F.col("discount"), None))
    priced = sold.withColumn("unit_price", price)
    return priced.select(
        "id", "ts", "kind", "n", "s", "customer_id", "payment_method", "eta_minutes", "returned_at", F.col("booked").cast("int").alias("quantity"),
        "unit_price", "cost_price", (F.col("unit_price") * F.col("booked")).cast(MONEY_TYPE).alias("total"),
        ((F.col("unit_price") - F.col("cost_price")) * F.col("booked")).cast(MONEY_TYPE).alias("profit"),
    )


def last_states(events: DataFrame) -> DataFrame:
    """The stock, price, cost and discount that each product's last event left, as ``end``."""
    return events.groupBy("id").agg(F.max_by(F.struct("stock", "selling_price", "cost_price", "discount"), F.struct(*_ORDER)).alias("end"))


def store_outcome(products: DataFrame, last: DataFrame, booked: DataFrame) -> DataFrame:
    """Per product, its stock and price in the end, units sold and returned, and revenue and profit net of returns.

    ``last`` are the :func:`last_states`.
    """
    kept = F.col("returned_at").isNull()
    sums = booked.groupBy("id").agg(
        F.sum("quantity").alias("sold"), F.sum(F.when(~kept, F.col("quantity"))).alias("returned"),
        money_sum(F.when(kept, F.col("total"))).alias("revenue"), money_sum(F.when(kept, F.col("profit"))).alias("profit"))
    zero = F.lit(0)
    return products.select("id", "quantity", money("selling_price").alias("p0")).join(last, "id", "left").join(sums, "id", "left").select(
        "id", F.coalesce("end.stock", F.greatest("quantity", zero)).cast("int").alias("stock"),
        F.coalesce("end.selling_price", "p0").cast(MONEY_TYPE).alias("selling_price"),
        F.coalesce("sold", zero).cast("long").alias("units_sold"), F.coalesce("returned", zero).cast("long").alias("units_returned"),
        F.coalesce("revenue", zero).cast(MONEY_TYPE).alias("revenue"), F.coalesce("profit", zero).cast(MONEY_TYPE).alias("profit"))


def booked_lines(booked: DataFrame, products: DataFrame) -> DataFrame:
    """Bookings and their returns as rows of the order-line table."""
    names = products.select("id", F.col("name").alias("product_name"), "category")
    cart = F.col("kind") == CHECKOUT
    number = F.when(cart, F.concat(F.lit("ORD-K"), F.col("n").cast("string"))).otherwise(F.col("s"))
    # A booking that was returned makes two lines.
    lines = F.when(F.col("returned_at").isNull(), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    back, sold_as = F.col("is_return"), F.when(cart, F.concat_ws("-", number, "id")).otherwise(F.col("s"))
    returned_as = F.concat(sold_as, F.lit("-R"))
    signed = lambda c: F.when(back, -F.col(c)).otherwise(F.col(c)).cast(MONEY_TYPE).alias(c)
    return booked.join(names, "id").withColumn("is_return", F.explode(lines)).select(
        F.when(back, returned_as).otherwise(sold_as).alias("order_id"), F.col("id").alias("product_id"), "product_name", "category",
        "quantity", "unit_price", F.col("cost_price").alias("unit_cost"), signed("total"), signed("profit"), "is_return", cart.alias("manual"),
        F.when(back, F.col("returned_at")).otherwise(F.col("ts")).alias("ts"), F.coalesce("customer_id", F.lit("GUEST")).alias("customer_id"),
        F.timestamp_add("MINUTE", F.col("eta_minutes"), F.col("ts")).alias("delivery_date"),
        F.when(back, returned_as).otherwise(number).alias("confirmation_no"), "payment_method")


def catalogue_after(products: DataFrame, product_edits: DataFrame, last: DataFrame) -> DataFrame:
    """The catalogue with the :func:`last_states` of its products."""
    place = F.when(F.col("flash_sale").isNotNull(), F.struct("ts", "edit_id"))
    flags = product_edits.groupBy(F.col("product_id").alias("id")).agg(F.max_by("flash_sale", place).alias("flag"))
    new = {"quantity": "end.stock", "selling_price": "end.selling_price", "cost_price": "end.cost_price", "discount": "end.discount", "flash_sale": "flag"}
    joined = products.join(last, "id", "left").join(flags, "id", "left")
    return joined.select(*[
        F.coalesce(F.col(new[c]).cast(products.schema[c].dataType), F.col(c)).alias(c) if c in new else F.col(c) for c in products.columns])
