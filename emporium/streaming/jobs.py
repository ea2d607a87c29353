"""The live views of the store as streaming jobs.

Each ``stream_*`` function reads its feed from ``folder`` as a stream,
processes everything available (``availableNow``), and returns the view.
``root`` is where the job keeps its checkpoint, events and results; it
defaults to a new folder under the session's shared work folder. Run a job
again with the same ``root`` to resume after a stop.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium import settings as S
from emporium.functions.money import money, money_sum
from emporium.functions.rules import stock_bucket
from emporium.functions.timecols import utc_date, utc_floor, utc_hour
from emporium.operators import customers as crm
from emporium.operators import pricing
from emporium.session import fresh_folder
from emporium.sources.loaders import _exists, _is_dir, new_order_lines, prepare_order_lines, rebalanced
from emporium.sources.schemas import RAW
from emporium.sources.tables import read_table
from emporium.streaming.incremental import (
    View,
    apply_batch,
    drain,
    latest_version,
    result_of,
    run_totals,
    run_view,
    start,
    totals_of,
    upsert_version,
)


def read_stream(spark: SparkSession, folder: str, table: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """A table as a stream: ``<folder>/<table>.parquet`` as a file or a folder of parts.

    A micro-batch takes all files that have arrived, unless ``options`` sets
    ``maxBytesPerTrigger`` or ``maxFilesPerTrigger``.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(RAW[table]).options(**(options or {}))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root or fresh_folder(spark, name)


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- order-line ingest


def stream_ingest_order_lines(
    spark: SparkSession, folder: str, root: str | None = None, available_now: bool = True,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append streamed order lines to the stored table, each order id once.

    Two different rows with one id in a micro-batch stop the stream before any
    of the batch's rows are stored.
    """
    root = _root(spark, root, "stream_ingest_order_lines")
    table = f"{root}/order_lines"
    stored_schema = prepare_order_lines(_empty(spark, RAW["order_lines"])).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The schema is given, as a stopped first write leaves a folder without any file.
        stored = spark.read.schema(stored_schema).parquet(table) if _exists(spark, table) else None
        refuse = F.raise_error(F.concat(F.lit("order_lines: two different rows share order_id "), F.col("order_id")))
        fresh = new_order_lines(batch, stored)
        fresh = fresh.withColumn("order_id", F.when(F.col("__conflict"), refuse.cast("string")).otherwise(F.col("order_id")))
        fresh = fresh.drop("__conflict")
        rebalanced(fresh, "order_date").write.mode("append").partitionBy("order_date").parquet(table)

    drain(start(read_stream(spark, folder, "order_lines", source_options), f"{root}/checkpoint", handle, available_now))
    if not _exists(spark, table):
        return prepare_order_lines(_empty(spark, RAW["order_lines"]))
    return spark.read.parquet(table).select(*prepare_order_lines(read_table(spark, folder, "order_lines")).columns)


# ---------------------------------------------------------------- kpis


def stream_kpis(
    spark: SparkSession, folder: str, root: str | None = None, available_now: bool = True,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sales, cost, returns and sales lines per 6-minute window, kept current."""
    root = _root(spark, root, "stream_kpis")
    lines = read_stream(spark, folder, "order_lines", source_options).dropDuplicates(["order_id"])
    sale = ~F.col("is_return")
    cost = money("unit_cost") * F.col("quantity")
    agg = lines.groupBy(F.window("ts", f"{S.TICK_MINUTES} minutes").start.alias("window_start")).agg(
        money_sum(F.when(sale, money("total"))).alias("sales"),
        money_sum(F.when(sale, cost)).alias("cost"),
        money_sum(F.when(~sale, money("total"))).alias("returns"),
        money_sum(F.when(~sale, cost)).alias("returned_cost"),
        F.count_if(sale).cast("long").alias("lines"),
    )

    drain(run_totals(agg, root, available_now))
    schema = ("window_start timestamp, sales decimal(18,2), cost decimal(18,2), returns decimal(18,2), "
              "returned_cost decimal(18,2), lines bigint")
    return totals_of(spark, root, schema).select(
        "window_start",
        F.timestamp_add("MINUTE", F.lit(S.TICK_MINUTES), F.col("window_start")).alias("window_end"),
        "sales", "cost", "returns", "returned_cost", "lines",
    )


# ---------------------------------------------------------------- leaderboards


def stream_leaderboards(
    spark: SparkSession, folder: str, root: str | None = None, available_now: bool = True, top: int = 10,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Live category revenue and the top product names by revenue."""
    root = _root(spark, root, "stream_leaderboards")
    lines = read_stream(spark, folder, "order_lines", source_options).dropDuplicates(["order_id"]).where(~F.col("is_return"))
    boards = F.array(
        F.struct(F.lit("category").alias("board"), F.col("category").alias("name")),
        F.struct(F.lit("product").alias("board"), F.col("product_name").alias("name")),
    )
    agg = lines.select("total", "quantity", F.inline(boards)).groupBy("board", "name").agg(
        money_sum(money("total")).alias("revenue"), F.sum("quantity").cast("long").alias("units")
    )
    drain(run_totals(agg, root, available_now))
    totals = totals_of(spark, root, "board string, name string, revenue decimal(18,2), units bigint")
    best = [F.col("revenue").desc(), F.col("name").asc()]
    # Only the leading products are ranked, so that their many names are not sorted in one task.
    shown = totals.where("board = 'category'").union(totals.where("board = 'product'").orderBy(*best).limit(top))
    rank = F.row_number().over(Window.partitionBy("board").orderBy(*best))
    return shown.select("board", rank.cast("int").alias("rank"), "name", "revenue", "units")


# ---------------------------------------------------------------- traffic


def stream_traffic(
    spark: SparkSession, folder: str, root: str | None = None, available_now: bool = True,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Live distinct visits per UTC hour."""
    root = _root(spark, root, "stream_traffic")
    visits = read_stream(spark, folder, "visits", source_options).dropDuplicates(["visit_id"])
    # Windows align to the epoch, so these are UTC hours in any session time zone.
    agg = visits.groupBy(F.window("ts", "1 hour").start.alias("hour_start")).agg(
        F.count("*").cast("long").alias("visits")
    )

    drain(run_totals(agg, root, available_now))
    return totals_of(spark, root, "hour_start timestamp, visits bigint").select(
        "hour_start", utc_date(F.col("hour_start")).alias("day"),
        utc_hour(F.col("hour_start")).cast("int").alias("hour"), "visits",
    )


# ---------------------------------------------------------------- customers


def stream_customers(
    spark: SparkSession, folder: str, root: str | None = None, available_now: bool = True,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Live customer totals, segment and points as sales lines stream in."""
    root = _root(spark, root, "stream_customers")
    opening = read_table(spark, folder, "customers")
    lines = read_stream(spark, folder, "order_lines", source_options).dropDuplicates(["order_id"]).where(
        ~F.col("is_return") & F.col("customer_id").isNotNull()
    )
    agg = lines.groupBy("customer_id").agg(
        F.count("*").cast("long").alias("n"), money_sum(money("total")).alias("s"), F.max("ts").alias("t")
    )

    drain(run_totals(agg, root, available_now))
    current = crm.apply_sales(opening, totals_of(spark, root, "customer_id string, n bigint, s decimal(18,2), t timestamp"))
    return current.select("customer_id", "segment", "total_orders", "total_spent", "last_order_ts", "loyalty_points")


# ---------------------------------------------------------------- stock


def bucket_summaries(moves: DataFrame) -> DataFrame:
    """Each (product, hour) bucket's moves as one step ``q -> max(q + a, c)``.

    Within a bucket, with ``L`` the running sum of deltas in (ts, move_id)
    order, clamping after every move takes ``q`` to
    ``max(q + L_last, L_last - min(L))``.
    """
    w = Window.partitionBy("product_id", "bucket").orderBy("ts", "move_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = moves.withColumn("__l", F.sum("delta").over(w))
    return scanned.groupBy("product_id", "bucket").agg(
        F.sum("delta").cast("long").alias("a"), (F.sum("delta") - F.min("__l")).cast("long").alias("c")
    )


def fold_buckets(summaries: DataFrame, opening: DataFrame) -> DataFrame:
    """Stock after all buckets: compose each product's steps in bucket order.

    A product has at most one summary per hour of history, however many
    moves it has, so the per-product array stays small.
    """
    steps = summaries.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "a", "c"))).alias("steps")
    )
    j = steps.join(opening, "product_id", "inner")
    stock = F.aggregate(
        F.col("steps"), F.col("opening").cast("long"), lambda q, x: F.greatest(q + x["a"], x["c"])
    )
    return j.select("product_id", stock.cast("int").alias("stock"))


def stream_stock(
    spark: SparkSession, folder: str, root: str | None = None, available_now: bool = True,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Live stock per product, clamped at zero after every movement in time order.

    Moves are de-duplicated in the state store and kept by hour bucket; a
    micro-batch re-summarises only the (product, hour) buckets it touches
    and re-folds only the touched products' hour summaries, so late moves are
    placed exactly without replaying whole histories.
    """
    root = _root(spark, root, "stream_stock")
    products = read_table(spark, folder, "products")
    opening = products.select(F.col("id").alias("product_id"), F.col("quantity").alias("opening"))
    lines = read_stream(spark, folder, "order_lines", source_options).select(
        "product_id",
        F.concat(F.lit("O"), F.col("order_id")).alias("move_id"),
        "ts",
        F.when(F.col("is_return"), F.col("quantity")).otherwise(-F.col("quantity")).cast("int").alias("delta"),
    )
    restocks = read_stream(spark, folder, "restocks", source_options).select(
        "product_id",
        F.concat(F.lit("R"), F.col("restock_id").cast("string")).alias("move_id"),
        "ts",
        F.coalesce(F.col("units"), F.lit(0)).cast("int").alias("delta"),
    )
    moves = (
        lines.unionByName(restocks)
        .where(F.col("product_id").isNotNull())
        .dropDuplicates(["move_id"])
        .withColumn("bucket", utc_floor(F.col("ts"), 3600))
        .withColumn("bucket_day", utc_date(F.col("ts")))
    )
    moves_schema = f"{', '.join(f'{c} {t}' for c, t in moves.dtypes)}, batch_id int"
    moves_path, summary_path, stock_path = f"{root}/moves", f"{root}/summaries", f"{root}/stock"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.join(opening.select("product_id"), "product_id", "left_semi").persist()
        try:
            rebalanced(batch, "bucket_day").write.mode("overwrite").partitionBy("bucket_day").parquet(
                f"{moves_path}/batch_id={batch_id}"
            )
            touched = batch.select("product_id", "bucket_day", "bucket").distinct()
            stored = spark.read.schema(moves_schema).parquet(moves_path)  # a batch of unknown products writes no file
            fresh = bucket_summaries(stored.join(touched, ["product_id", "bucket_day", "bucket"], "left_semi"))
            upsert_version(fresh, summary_path, ["product_id", "bucket"], batch_id)
            products_touched = touched.select("product_id").distinct()
            summaries = spark.read.parquet(f"{summary_path}/version={batch_id}").join(
                products_touched, "product_id", "left_semi"
            )
            upsert_version(fold_buckets(summaries, opening), stock_path, ["product_id"], batch_id)
        finally:
            batch.unpersist()

    drain(start(moves, f"{root}/checkpoint", handle, available_now))
    live = latest_version(spark, stock_path)
    if live is None:
        live = _empty(spark, "product_id string, stock int")
    j = products.select("id", "quantity").join(live, products.id == live.product_id, "left")
    stock = F.coalesce(F.col("stock"), F.col("quantity")).cast("int")
    return j.select("id", stock.alias("stock"), stock_bucket(stock).alias("status"))


# ---------------------------------------------------------------- flash sales


def stream_flash_sales(
    spark: SparkSession, folder: str, root: str | None = None, available_now: bool = True,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Live accepted flash sales; late starts are placed by their time.

    Besides the accepted sales, each micro-batch writes the sales still open
    at the stream's clock (the latest start time seen so far) under
    ``<root>/open``; a sale leaves that table once the clock passes its end.
    """
    root = _root(spark, root, "stream_flash_sales")

    def keyed(events: DataFrame) -> DataFrame:
        return events

    view = View(root, "start_id", ["product_id"], keyed, pricing.flash_sale_status)
    open_path, clock_path = f"{root}/open", f"{root}/clock"

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(view, batch, batch_id)
        # The clock is kept on its own: with no sale open, a late start must not turn it back.
        clock = batch.agg(F.max("ts").alias("clock"))
        previous = latest_version(spark, clock_path, before=batch_id)
        if previous is not None:
            clock = clock.unionByName(previous).agg(F.max("clock").alias("clock"))
        clock.write.mode("overwrite").parquet(f"{clock_path}/version={batch_id}")
        accepted = spark.read.parquet(f"{view.result}/version={batch_id}")
        now = spark.read.parquet(f"{clock_path}/version={batch_id}").scalar()
        accepted.where(F.col("end_ts") > now).withColumn("clock", now).write.mode("overwrite").parquet(
            f"{open_path}/version={batch_id}"
        )

    drain(start(read_stream(spark, folder, "flash_starts", source_options).dropDuplicates(["start_id"]), view.checkpoint, handle,
                available_now))
    return result_of(spark, view, _empty(spark, "product_id string, start_id bigint, start_ts timestamp, end_ts timestamp"))


def open_flash_sales_of(spark: SparkSession, root: str) -> DataFrame | None:
    """The sales a ``stream_flash_sales`` job at ``root`` holds open at its clock."""
    return latest_version(spark, f"{root}/open")


def open_flash_sales(accepted: DataFrame, at) -> DataFrame:
    """Sales still running at ``at``; the rest have expired at their end time."""
    return accepted.where((F.col("start_ts") <= at) & (F.col("end_ts") > at))


# What each live view holds once its stream is drained, as DuckDB SQL over the tables.
STREAM_KPIS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
w AS (SELECT *, to_timestamp(floor(epoch_us(ts) / 360000000) * 360) AS ws FROM l)
SELECT ws AS window_start, ws + INTERVAL 6 MINUTE AS window_end,
  CAST(COALESCE(SUM(CAST(total AS DECIMAL(18,2))) FILTER (WHERE NOT is_return), 0) AS DECIMAL(18,2)) AS sales,
  CAST(COALESCE(SUM(CAST(unit_cost AS DECIMAL(18,2)) * quantity) FILTER (WHERE NOT is_return), 0) AS DECIMAL(18,2)) AS cost,
  CAST(COALESCE(SUM(CAST(total AS DECIMAL(18,2))) FILTER (WHERE is_return), 0) AS DECIMAL(18,2)) AS returns,
  CAST(COALESCE(SUM(CAST(unit_cost AS DECIMAL(18,2)) * quantity) FILTER (WHERE is_return), 0) AS DECIMAL(18,2))
    AS returned_cost,
  CAST(COUNT(*) FILTER (WHERE NOT is_return) AS BIGINT) AS lines
FROM w GROUP BY ws
"""

STREAM_TRAFFIC_SQL = """
WITH v AS (SELECT DISTINCT visit_id, ts FROM visits),
h AS (SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hs, visit_id FROM v)
SELECT hs AS hour_start, CAST(timezone('UTC', hs) AS DATE) AS day, CAST(hour(timezone('UTC', hs)) AS INTEGER) AS hour,
       CAST(COUNT(*) AS BIGINT) AS visits
FROM h GROUP BY hs
"""

STREAM_LEADERBOARDS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE NOT is_return),
b AS (SELECT 'category' AS board, category AS name, CAST(total AS DECIMAL(18,2)) AS v, quantity FROM l
      UNION ALL SELECT 'product', product_name, CAST(total AS DECIMAL(18,2)), quantity FROM l),
g AS (SELECT board, name, CAST(SUM(v) AS DECIMAL(18,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units
      FROM b GROUP BY board, name),
r AS (SELECT *, row_number() OVER (PARTITION BY board ORDER BY revenue DESC, name) AS rank FROM g)
SELECT board, CAST(rank AS INTEGER) AS rank, name, revenue, units FROM r WHERE board = 'category' OR rank <= 10
"""

STREAM_STOCK_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT * FROM order_lines),
m AS (
  SELECT l.product_id, 'O' || l.order_id AS move_id, l.ts,
         CAST(CASE WHEN l.is_return THEN l.quantity ELSE -l.quantity END AS INTEGER) AS delta
  FROM l JOIN products p ON p.id = l.product_id
  UNION ALL
  SELECT r.product_id, 'R' || CAST(r.restock_id AS VARCHAR), r.ts, CAST(COALESCE(r.units, 0) AS INTEGER)
  FROM restocks r JOIN products p ON p.id = r.product_id),
s AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ts, move_id) AS i FROM m),
walk AS (
  SELECT s.product_id, s.i, greatest(p.quantity + s.delta, 0) AS q
  FROM s JOIN products p ON p.id = s.product_id WHERE s.i = 1
  UNION ALL
  SELECT s.product_id, s.i, greatest(w.q + s.delta, 0)
  FROM walk w JOIN s ON s.product_id = w.product_id AND s.i = w.i + 1),
last AS (SELECT product_id, arg_max(q, i) AS q FROM walk GROUP BY product_id),
st AS (SELECT p.id, CAST(COALESCE(last.q, p.quantity) AS INTEGER) AS stock FROM products p LEFT JOIN last ON last.product_id = p.id)
SELECT id, stock, CASE WHEN stock = 0 THEN 'Out of Stock' WHEN stock <= 15 THEN 'Low Stock'
                       WHEN stock <= 150 THEN 'In Stock' ELSE 'Overstocked' END AS status
FROM st
"""


def _stream_sql() -> dict[str, str]:
    from emporium.operators.customers import CUSTOMER_ROLLUP_SQL
    from emporium.operators.pricing import FLASH_SALE_STATUS_SQL
    from emporium.sources.loaders import INGEST_ORDER_LINES_SQL

    return {
        "stream_customers": "SELECT customer_id, segment, total_orders, total_spent, last_order_ts, loyalty_points FROM ("
        + CUSTOMER_ROLLUP_SQL + ")",
        "stream_flash_sales": FLASH_SALE_STATUS_SQL,
        "stream_ingest_order_lines": INGEST_ORDER_LINES_SQL,
    }


_derived = _stream_sql()
STREAM_CUSTOMERS_SQL = _derived["stream_customers"]
STREAM_FLASH_SALES_SQL = _derived["stream_flash_sales"]
STREAM_INGEST_ORDER_LINES_SQL = _derived["stream_ingest_order_lines"]
