"""Churn risks against the purchases that followed."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F
from rows import at, frame, line

from emporium.operators.churn import churn_risk
from emporium.sources.tables import read_table

AS_OF = datetime(2026, 12, 25, tzinfo=timezone.utc)


def test_risks_tell_who_lapses_and_how_many(spark, data_dir):
    customers, lines = (read_table(spark, f"{data_dir}/sf0.01", t) for t in ("customers", "order_lines"))
    risks = {r.customer_id: r.risk for r in churn_risk(customers, lines, AS_OF).collect()}
    after = lines.where(~F.col("is_return") & F.col("ts").between("2026-12-25", "2027-01-01")).select("customer_id").distinct()
    bought = {r.customer_id for r in after.collect()}
    gone, stayed = ([risk for c, risk in risks.items() if (c in bought) == b] for b in (False, True))
    pairs = np.subtract.outer(gone, stayed)
    assert (pairs > 0).mean() + (pairs == 0).mean() / 2 >= 0.58
    assert abs(np.mean(list(risks.values())) - len(gone) / len(risks)) <= 0.06

    before = lines.where(F.col("ts") < F.lit("2026-12-25").cast("timestamp"))
    shuffled = before.unionAll(before.where("quantity = 1")).orderBy(F.rand(1)).repartition(7)
    assert {r.customer_id: r.risk for r in churn_risk(customers, shuffled, AS_OF).collect()} == risks


def test_first_purchases_get_a_risk_too(spark):
    customers = frame(spark, "customers", [dict(customer_id=c, segment="New", total_orders=0, total_spent=0.0, loyalty_points=0, joined_date=at()) for c in ("C1", "C2")])
    lines = frame(spark, "order_lines", [line("a", ts=at(days=80)), line("b", customer_id="GUEST"), line("c", customer_id=None), line("d", customer_id="C2", ts=at(days=90))])
    (found,) = churn_risk(customers, lines, AS_OF).collect()
    assert found.customer_id == "C1" and 0 < found.risk < 1
    assert churn_risk(customers, lines.limit(0), AS_OF).count() == 0
