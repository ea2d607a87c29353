"""Reproducible uniform draws from a seeded hash.

``u(x)`` is the first 8 hex digits of ``md5(seed + ':' + x)`` read as an
integer and divided by 2^32, so any engine with MD5 can reproduce a sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(key: Column, seed: str) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)
