"""Physical plans: batch jobs stay in the JVM, scans read only what they need."""

from __future__ import annotations

import os

import pytest

from emporium.plans import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Order-dependent folds that run as pandas functions by design.
FOLDS = {"price_adjust", "flash_sale_status", "flash_sale_checks", "activity_feed", "flash_sale_uplift"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_group_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = plan_of(Q.top_rated_products(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sizing_grows_with_input_and_is_clamped():
    from emporium.session import sizing_conf

    small = sizing_conf(1 << 30)
    big = sizing_conf(100 * (1 << 40))
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 50_000
    assert int(sizing_conf(10 * (1 << 40))["spark.sql.shuffle.partitions"]) == 20_480


def test_stock_ledger_scans_rows_per_product_and_hour(spark, data_dir):
    """A best seller's moves are spread over (product, hour) window partitions."""
    import re

    plan = plan_of(Q.stock_ledger(spark, os.path.join(data_dir, "sf0.001")))
    windows = [line for line in plan.split("\n") if re.search(r"\bWindow \[", line)]
    row_windows = [w for w in windows if "__lsum" in w]
    assert row_windows and all("__bucket" in w.split("], [")[1] for w in row_windows), row_windows
