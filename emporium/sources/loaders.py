"""Writing the store's tables: first loads, idempotent appends, upserts.

Targets are folders of Parquet files on storage shared by the cluster. A
snapshot table (products, customers) is a folder of versions
``<target>/version=<n>``; an update writes the next version and readers take
the newest complete one, so a failed write never damages the table. The
order-line table is append-only, partitioned by ``order_date``; appends skip
ids already stored, which makes replays and restarts safe.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.functions.timecols import utc_date
from emporium.sources.schemas import ORDER_LINE_TABLE, RAW, typed_schema
from emporium.sources.tables import conform


class LoadError(ValueError):
    """A load was refused; nothing was written."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file fits a path pattern."""
    fs, p = _fs(spark, pattern)
    return bool(len(fs.globStatus(p) or []))


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def check_columns(df: DataFrame, table: str) -> None:
    """Every column of the table's schema must be present (matched by name)."""
    have = {c.lower() for c in df.columns}
    missing = [f.name for f in RAW[table].fields if f.name.lower() not in have]
    if missing:
        raise LoadError(f"{table}: missing columns {missing}")


def check_key(df: DataFrame, key: str, what: str) -> None:
    """Fail on a null or repeated key. One aggregate pass, no collect of rows."""
    stats = df.groupBy(key).agg(F.count("*").alias("c")).agg(
        F.max(F.when(F.col(key).isNull(), F.lit(1)).otherwise(F.lit(0))).alias("nulls"),
        F.max("c").alias("most"),
    ).first()
    if stats is None or stats["most"] is None:
        return
    if stats["nulls"]:
        raise LoadError(f"{what}: null {key}")
    if stats["most"] > 1:
        raise LoadError(f"{what}: repeated {key}")


def rebalanced(df: DataFrame, column: str) -> DataFrame:
    """Group rows by a partition column before a partitioned write.

    The ``rebalance`` hint lets adaptive execution merge small partitions
    and split a large one, so each day gets few files without one task
    writing a whole busy day.
    """
    return df.hint("rebalance", column)


# ---------------------------------------------------------------- versioned snapshots


def _versions(spark: SparkSession, target: str, complete: bool = True) -> list[int]:
    """Version numbers in order, by default without those whose write was stopped."""
    if not _exists(spark, target):
        return []
    fs, p = _fs(spark, target)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and (not complete or fs.exists(status.getPath().suffix("/_SUCCESS"))):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_latest(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest complete version of a snapshot table, or None."""
    versions = _versions(spark, target)
    if not versions:
        return None
    return spark.read.parquet(f"{target}/version={versions[-1]}")


def write_version(spark: SparkSession, df: DataFrame, target: str, change: str | None = None) -> str:
    """Write ``df`` as the next version of a snapshot table.

    ``change`` names what the version adds to the one before. The name is
    stored in the schema of the files, so it appears exactly when the version
    does, and :func:`holds_change` finds it again.
    """
    versions = _versions(spark, target, complete=False)
    path = f"{target}/version={(versions[-1] + 1) if versions else 0}"
    if change is not None:
        df = df.withMetadata(df.columns[0], {"change": change})
    df.write.mode("errorifexists").parquet(path)
    return path


def holds_change(spark: SparkSession, target: str, change: str) -> bool:
    """Whether a version of the snapshot table was written for ``change``."""
    schemas = (spark.read.parquet(f"{target}/version={v}").schema for v in reversed(_versions(spark, target)))
    return any(field.metadata.get("change") == change for schema in schemas for field in schema)


def upsert_by_key(spark: SparkSession, rows: DataFrame, target: str, key: str, change: str | None = None) -> str:
    """New version = stored rows whose ``key`` is not in ``rows``, plus ``rows``."""
    current = read_latest(spark, target)
    if current is None:
        return write_version(spark, rows, target, change)
    kept = current.select(*rows.columns).join(rows.select(key), key, "left_anti")
    return write_version(spark, kept.unionByName(rows), target, change)


def _first_load(spark: SparkSession, rows: DataFrame, target: str, key: str, table: str) -> DataFrame:
    check_columns(rows, table)
    typed = conform(rows, typed_schema(table))
    existing = read_latest(spark, target)
    if existing is not None and not existing.isEmpty():
        return spark.createDataFrame([], typed.schema)
    check_key(typed, key, table)
    path = write_version(spark, typed, target)
    return spark.read.parquet(path).select(*typed.columns)


def load_catalog(spark: SparkSession, products: DataFrame, target: str) -> DataFrame:
    """Load the catalogue into an empty products table; no rows if it holds any."""
    return _first_load(spark, products, target, "id", "products")


def load_customers(spark: SparkSession, customers: DataFrame, target: str) -> DataFrame:
    """Load the customer snapshot into an empty customers table."""
    return _first_load(spark, customers, target, "customer_id", "customers")


# ---------------------------------------------------------------- order lines


def prepare_order_lines(delivered: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Delivered lines in the stored form: defaults, decimals, ``order_date``.

    ``keep`` names extra columns of ``delivered`` carried along unchanged.
    """
    schema = typed_schema("order_lines")
    schema = StructType(schema.fields + [delivered.schema[c] for c in keep])
    typed = conform(delivered, schema)
    return typed.select(
        *[
            F.coalesce(F.col("customer_id"), F.lit("GUEST")).alias("customer_id") if c == "customer_id"
            else F.coalesce(F.col("confirmation_no"), F.col("order_id")).alias("confirmation_no") if c == "confirmation_no"
            else F.col(c)
            for c in typed.columns
        ],
        utc_date(F.col("ts")).alias("order_date"),
    ).select(*[f.name for f in ORDER_LINE_TABLE.fields], *keep)


def collapse_copies(rows: DataFrame) -> DataFrame:
    """One row per ``order_id`` and a ``__conflict`` flag, in one aggregate.

    Copies of an id are meant to be identical. The smallest and largest
    whole row per id are taken together (partially, map-side); the row is the
    smallest, and the id conflicts when the two differ.
    """
    others = [c for c in rows.columns if c != "order_id"]
    agg = rows.groupBy("order_id").agg(
        F.min(F.struct(*others)).alias("__lo"), F.max(F.struct(*others)).alias("__hi")
    )
    return agg.select(
        "order_id", *[F.col("__lo")[c].alias(c) for c in others], (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("__conflict")
    )


def new_order_lines(delivered: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Lines of a delivery not yet stored, one per ``order_id``, with ``__conflict``.

    Copies of a line are identical, so a stored copy sits in the partition
    of the same ``order_date``. The delivery's dates are read first (one
    value per calendar day), and only their partitions of the table are
    scanned, and only for ``order_id``. An id that comes again with another
    date is no copy and is stored again.
    """
    lines = prepare_order_lines(delivered)
    rows = collapse_copies(lines)
    if stored is not None:
        days = [r.order_date for r in lines.select("order_date").distinct().collect()]
        existing = stored.where(F.col("order_date").isin(days)).select("order_date", "order_id")
        rows = rows.join(existing, ["order_date", "order_id"], "left_anti")
    return rows


def ingest_order_lines(spark: SparkSession, delivered: DataFrame, table: str) -> DataFrame:
    """Append a delivery to the order-line table at ``table``; returns the table.

    Rerunning the same delivery, or rerunning after a failed run, adds
    nothing twice: every stored id is skipped. Two different rows with one
    id fail the job before anything is written.
    """
    stored = _try_read(spark, table)
    fresh = new_order_lines(delivered, stored)
    clash = "order_lines: two different rows share one order_id"
    # All rows are worked out before they are grouped by day, so a clash ends the job before its first write.
    checked_id = F.when(F.col("__conflict"), F.raise_error(clash)).otherwise(F.col("order_id"))
    rows = fresh.withColumn("order_id", checked_id).drop("__conflict")
    try:
        rebalanced(rows, "order_date").write.mode("append").partitionBy("order_date").parquet(table)
    except PySparkException as error:
        if clash in str(error):
            raise LoadError(clash) from error
        raise
    return spark.read.parquet(table).select(*[f.name for f in ORDER_LINE_TABLE.fields])


def write_order_line_checks(spark: SparkSession, checked: DataFrame, table: str, quarantine: str) -> None:
    """Passing lines go to the order-line table, failing ones to quarantine."""
    checked = checked.persist()
    try:
        good = checked.where(F.col("rule").isNull()).drop("rule")
        ingest_order_lines(spark, good, table)
        failing = checked.where(F.col("rule").isNotNull())
        bad = prepare_order_lines(failing, keep=("rule",))
        rebalanced(bad, "order_date").write.mode("append").partitionBy("order_date").parquet(quarantine)
    finally:
        checked.unpersist()


# ---------------------------------------------------------------- daily close


def write_daily_close(close: DataFrame, target: str) -> None:
    """Write one partition per day, replacing only the days present in ``close``.

    Restating a day after late lines is a rewrite of that day's partition
    with dynamic partition overwrite; other days are untouched.
    """
    (
        rebalanced(close.withColumn("close_day", F.col("day")), "close_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("close_day")
        .parquet(target)
    )


def restate_daily_close(order_lines: DataFrame, visits: DataFrame, late_lines: DataFrame, target: str) -> None:
    """Recompute and rewrite only the days that ``late_lines`` touch."""
    from emporium.operators.sales import daily_close

    days = late_lines.select(utc_date(F.col("ts")).alias("day")).distinct()
    lines = order_lines.join(days, utc_date(F.col("ts")) == days["day"], "left_semi")
    seen = visits.join(days, utc_date(F.col("ts")) == days["day"], "left_semi")
    write_daily_close(daily_close(lines, seen), target)


LOAD_CATALOG_SQL = """
SELECT id, name, brand, category, CAST(cost_price AS DECIMAL(18,2)) AS cost_price,
       CAST(selling_price AS DECIMAL(18,2)) AS selling_price, CAST(discount AS DECIMAL(5,2)) AS discount, quantity,
       CAST(rating AS DECIMAL(2,1)) AS rating, image, flash_sale, trending
FROM products
"""

LOAD_CUSTOMERS_SQL = """
SELECT customer_id, name, email, phone, city, segment, joined_date, total_orders,
       CAST(total_spent AS DECIMAL(18,2)) AS total_spent, last_order_ts, loyalty_points
FROM customers
"""

INGEST_ORDER_LINES_SQL = """
SELECT order_id, product_id, product_name, category, quantity, CAST(unit_price AS DECIMAL(18,2)) AS unit_price,
       CAST(unit_cost AS DECIMAL(18,2)) AS unit_cost, CAST(total AS DECIMAL(18,2)) AS total,
       CAST(profit AS DECIMAL(18,2)) AS profit, is_return, manual, ts, COALESCE(customer_id, 'GUEST') AS customer_id,
       delivery_date, COALESCE(confirmation_no, order_id) AS confirmation_no, payment_method,
       CAST(timezone('UTC', ts) AS DATE) AS order_date
FROM (SELECT DISTINCT * FROM order_lines)
"""
