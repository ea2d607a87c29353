"""Streaming views equal their batch twins over several micro-batches,
with shuffled arrival, and after a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import oracle
from rows import at, frame, line, product
from emporium import streaming as L
from emporium.operators import pricing
from emporium.plans import queries as Q
from emporium.sources.tables import read_table

ONE_FILE = {"maxFilesPerTrigger": "1"}  # so that a feed of several files takes several micro-batches


def split_feed(spark, src: str, dst: str, table: str, parts: int, seed: int = 7) -> None:
    """Copy ``table`` into ``parts`` files in random order (arrival order is not time order)."""
    df = read_table(spark, src, table).orderBy(F.rand(seed))
    df.repartition(parts).write.parquet(os.path.join(dst, f"{table}.parquet"))


@pytest.fixture(scope="module")
def feed(spark, data_dir, tmp_path_factory):
    src = os.path.join(data_dir, "sf0.001")
    dst = str(tmp_path_factory.mktemp("feed"))
    for t in ("order_lines", "visits", "restocks", "flash_starts"):
        split_feed(spark, src, dst, t, 4)
    for t in ("products", "customers"):
        read_table(spark, src, t).write.parquet(os.path.join(dst, f"{t}.parquet"))
    return src, dst


def same(a, b):
    ra, rb = oracle.rows_of_spark(a), oracle.rows_of_spark(b.select(*a.columns))
    assert ra == rb, oracle.diff(ra, rb)


def test_traffic_matches_batch(spark, feed):
    src, dst = feed
    live = L.stream_traffic(spark, dst, source_options=ONE_FILE)
    daily = live.groupBy("day").agg(F.sum("visits").cast("long").alias("visits"))
    same(Q.daily_traffic(spark, src), daily)


def test_customers_match_batch(spark, feed):
    src, dst = feed
    live = L.stream_customers(spark, dst, source_options=ONE_FILE)
    batch = Q.customer_rollup(spark, src).select(*live.columns)
    same(batch, live)


def test_stock_matches_batch_and_restart(spark, feed, scratch):
    src, dst = feed
    root = os.path.join(scratch, "stock")
    first = L.stream_stock(spark, dst, root=root, source_options=ONE_FILE)
    again = L.stream_stock(spark, dst, root=root, source_options=ONE_FILE)  # restart: nothing new, nothing counted twice
    ledger = Q.stock_ledger(spark, src)
    last = ledger.groupBy("product_id").agg(F.max_by("stock_after", F.struct("ts", "move_id")).alias("s"))
    products = read_table(spark, src, "products")
    want = products.join(last, products.id == last.product_id, "left").select(
        "id", F.coalesce("s", "quantity").cast("int").alias("stock"))
    same(want, first.select("id", "stock"))
    same(want, again.select("id", "stock"))


def test_flash_sales_match_batch(spark, feed):
    src, dst = feed
    same(Q.flash_sale_status(spark, src), L.stream_flash_sales(spark, dst, source_options=ONE_FILE))


def test_ingest_stream_equals_batch_ingest(spark, feed, scratch):
    src, dst = feed
    live = L.stream_ingest_order_lines(spark, dst, root=os.path.join(scratch, "ingest"), source_options=ONE_FILE)
    same(Q.ingest_order_lines(spark, src), live)


def test_totals_are_empty_before_the_first_batch(spark, scratch):
    frame(spark, "visits", []).write.parquet(os.path.join(scratch, "visits.parquet"))
    assert L.stream_traffic(spark, scratch).count() == 0


def test_open_sales_expire_at_their_end(spark):

    accepted = pricing.flash_sale_status(frame(spark, "flash_starts", [
        dict(start_id=1, product_id="A", ts=at(0), duration_ticks=2),
        dict(start_id=2, product_id="B", ts=at(5), duration_ticks=10),
    ]))
    assert {r.start_id for r in L.jobs.open_flash_sales(accepted, F.lit(at(11)).cast("timestamp")).collect()} == {1, 2}
    assert {r.start_id for r in L.jobs.open_flash_sales(accepted, F.lit(at(12)).cast("timestamp")).collect()} == {2}


def test_flash_stream_keeps_open_sales_at_its_clock(spark, feed, scratch):
    src, dst = feed
    root = os.path.join(scratch, "flash")
    accepted = L.stream_flash_sales(spark, dst, root=root, source_options=ONE_FILE)
    still_open = L.jobs.open_flash_sales_of(spark, root)
    clock = read_table(spark, src, "flash_starts").agg(F.max("ts")).first()[0]
    want = {r.start_id for r in accepted.collect() if r.end_ts > clock}
    assert {r.start_id for r in still_open.collect()} == want


def test_a_late_start_does_not_reopen_an_ended_sale(spark, scratch):
    # Two starts made up for the test; the second file holds the late one.
    for i, (start, minutes) in enumerate((("S1", 600), ("S2", 0))):
        frame(spark, "flash_starts", [{"start_id": i, "product_id": start, "ts": at(minutes), "duration_ticks": 4 if i else None}]).coalesce(1).write.mode("append").parquet(
            os.path.join(scratch, "flash_starts.parquet")
        )
        root = os.path.join(scratch, "flash")
        L.stream_flash_sales(spark, scratch, root=root)
    assert L.jobs.open_flash_sales_of(spark, root).count() == 0


def test_stock_stream_survives_a_batch_of_unknown_products(spark, scratch):
    frame(spark, "products", [product("P1")]).write.parquet(os.path.join(scratch, "products.parquet"))
    frame(spark, "restocks", []).write.parquet(os.path.join(scratch, "restocks.parquet"))
    root = os.path.join(scratch, "stock")
    for i, known in enumerate(("none", "P1")):
        frame(spark, "order_lines", [line(f"O{i}", product_id=known, quantity=3)]).coalesce(1).write.mode("append").parquet(os.path.join(scratch, "order_lines.parquet"))
        live = L.stream_stock(spark, scratch, root=root)
    assert [r.stock for r in live.collect()] == [7]


def test_ingest_stream_resumes_after_a_stopped_first_write(spark, scratch):
    frame(spark, "order_lines", [line("O1")]).write.parquet(os.path.join(scratch, "order_lines.parquet"))
    root = os.path.join(scratch, "ingest")
    os.makedirs(os.path.join(root, "order_lines", "_temporary"))
    assert L.stream_ingest_order_lines(spark, scratch, root=root).count() == 1


def test_ingest_stream_stops_at_conflicting_copies(spark, scratch):
    # Two different rows with one id, made up for the test.
    frame(spark, "order_lines", [line("O1", quantity=1), line("O1", quantity=2)]).write.parquet(os.path.join(scratch, "order_lines.parquet"))
    with pytest.raises(Exception, match="two different rows"):
        L.stream_ingest_order_lines(spark, scratch, root=os.path.join(scratch, "ingest"))
