"""Structured Streaming jobs that keep the store's live views current.

Every job reads its feed as a stream. Totals stay in the stream's own state and
are read from there; order-dependent views are recomputed for the keys that a
micro-batch touches (see :mod:`emporium.streaming.incremental`). Results do not depend on batch
boundaries or arrival order, no event is dropped for being late, and a
restart resumes from the checkpoint without double counting.
"""

from emporium.streaming.jobs import (
    stream_customers,
    stream_flash_sales,
    stream_ingest_order_lines,
    stream_kpis,
    stream_leaderboards,
    stream_stock,
    stream_traffic,
)

__all__ = [
    "stream_customers",
    "stream_flash_sales",
    "stream_ingest_order_lines",
    "stream_kpis",
    "stream_leaderboards",
    "stream_stock",
    "stream_traffic",
]
