"""Store traffic from visit events: the tick log, days, hours, distinct visitors.

The visit feed delivers some events twice; every count here is of distinct
``visit_id`` values (copies are identical), taken after filters so a day's
query reads only that day's row groups.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium import settings as S
from emporium.functions.timecols import tick_index, tick_start, ts_lit, utc_date, utc_hour


def _distinct_visits(visits: DataFrame, *cols: str) -> DataFrame:
    return visits.select("visit_id", *cols).dropDuplicates(["visit_id"])


def build_traffic_log(visits: DataFrame, origin: datetime = S.ORIGIN, tick_minutes: int = S.TICK_MINUTES) -> DataFrame:
    """One visit count per tick from ``origin``, with its day and hour numbers."""
    v = _distinct_visits(visits.where(F.col("ts") >= ts_lit(origin)), "ts")
    per_tick = v.groupBy(tick_index(F.col("ts"), origin, tick_minutes).alias("tick")).agg(
        F.count("*").cast("int").alias("customers")
    )
    minutes = F.col("tick") * tick_minutes
    return per_tick.select(
        tick_start(F.col("tick"), origin, tick_minutes).alias("ts"),
        F.floor(minutes / 1440).cast("int").alias("sim_day"),
        F.pmod(F.floor(minutes / 60), F.lit(24)).cast("int").alias("hour"),
        "customers",
    )


BUILD_TRAFFIC_LOG_SQL = """
WITH v AS (SELECT DISTINCT visit_id, ts FROM visits WHERE ts >= TIMESTAMPTZ '2026-10-01 00:00:00+00'),
t AS (SELECT floor(floor((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00')) / 60000000) / 6) AS tick, COUNT(*) AS c FROM v GROUP BY 1)
SELECT TIMESTAMPTZ '2026-10-01 00:00:00+00' + CAST(tick * 6 AS BIGINT) * INTERVAL 1 MINUTE AS ts,
       CAST(floor(tick * 6 / 1440) AS INTEGER) AS sim_day, CAST(floor(tick * 6 / 60) % 24 AS INTEGER) AS hour,
       CAST(c AS INTEGER) AS customers
FROM t
"""


def hourly_traffic(visits: DataFrame, day: date = date(2026, 12, 24)) -> DataFrame:
    """Distinct visits per UTC hour of ``day``; hours without visits are absent."""
    start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    end = start + timedelta(days=1)
    v = _distinct_visits(visits.where((F.col("ts") >= ts_lit(start)) & (F.col("ts") < ts_lit(end))), "ts")
    return v.groupBy(utc_hour(F.col("ts")).cast("int").alias("hour")).agg(F.count("*").cast("long").alias("visitors"))


HOURLY_TRAFFIC_SQL = """
SELECT CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour, CAST(COUNT(DISTINCT visit_id) AS BIGINT) AS visitors
FROM visits WHERE ts >= TIMESTAMPTZ '2026-12-24 00:00:00+00' AND ts < TIMESTAMPTZ '2026-12-25 00:00:00+00'
GROUP BY 1
"""


def daily_traffic(visits: DataFrame) -> DataFrame:
    v = _distinct_visits(visits, "ts")
    return v.groupBy(utc_date(F.col("ts")).alias("day")).agg(F.count("*").cast("long").alias("visits"))


DAILY_TRAFFIC_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, CAST(COUNT(DISTINCT visit_id) AS BIGINT) AS visits FROM visits GROUP BY 1
"""


def approx_daily_visitors(visits: DataFrame, log_registers: int = 14) -> DataFrame:
    """Distinct signed-in visitors per UTC day, within 5%.

    A HyperLogLog sketch per day is built map-side and merged after the
    shuffle; repeated events change no sketch. With 2^14 registers its standard
    error is under 1%, and it counts small days almost exactly.
    """
    signed_in = visits.where(F.col("customer_id").isNotNull())
    sketch = F.hll_sketch_agg("customer_id", log_registers)
    return signed_in.groupBy(utc_date(F.col("ts")).alias("day")).agg(F.hll_sketch_estimate(sketch).cast("double").alias("visitors"))


def hourly_conversion(order_lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Checkouts per visit for each UTC hour of the day over the whole period.

    A checkout is a distinct confirmation number among manual sales lines,
    placed in the hour of its first line; visits count once per visit id.
    Both sides are aggregated to 24 rows before they are joined.
    """
    firsts = (
        order_lines.where(~F.col("is_return") & F.col("manual") & F.col("confirmation_no").isNotNull())
        .select("order_id", "confirmation_no", "ts")
        .dropDuplicates(["order_id"])
        .groupBy("confirmation_no")
        .agg(F.min("ts").alias("ts"))
    )
    per_hour_checkouts = firsts.groupBy(
        utc_hour(F.col("ts")).cast("int").alias("hour")
    ).agg(F.count("*").cast("long").alias("checkouts"))
    per_hour_visits = _distinct_visits(visits, "ts").groupBy(utc_hour(F.col("ts")).cast("int").alias("hour")).agg(
        F.count("*").cast("long").alias("visits")
    )
    j = per_hour_visits.join(per_hour_checkouts, "hour", "full")
    visits_n = F.coalesce(F.col("visits"), F.lit(0)).cast("long")
    checkouts_n = F.coalesce(F.col("checkouts"), F.lit(0)).cast("long")
    return j.select(
        "hour", visits_n.alias("visits"), checkouts_n.alias("checkouts"),
        F.when(visits_n > 0, checkouts_n.cast("double") / visits_n.cast("double")).alias("conversion"),
    )


HOURLY_CONVERSION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE NOT is_return AND manual AND confirmation_no IS NOT NULL),
c AS (SELECT confirmation_no, MIN(ts) AS ts FROM l GROUP BY confirmation_no),
ch AS (SELECT CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour, COUNT(*) AS checkouts FROM c GROUP BY 1),
vh AS (SELECT CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour, COUNT(DISTINCT visit_id) AS visits FROM visits GROUP BY 1)
SELECT COALESCE(vh.hour, ch.hour) AS hour, CAST(COALESCE(visits, 0) AS BIGINT) AS visits,
       CAST(COALESCE(checkouts, 0) AS BIGINT) AS checkouts,
       CASE WHEN COALESCE(visits, 0) > 0 THEN COALESCE(checkouts, 0) / visits END AS conversion
FROM vh FULL JOIN ch ON vh.hour = ch.hour
"""
