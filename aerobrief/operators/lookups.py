"""Joins against lookup tables, broadcast only behind a size check.

The airport list, the provider list and the glossary are fixed lookups in
normal operation, but nothing stops a caller from passing a large table.
``lookup`` broadcasts a side only when Catalyst's size estimate, which for
a file scan is bounded by the size of the files read, is within the limit;
otherwise the side is left as is, Spark plans a shuffle join, and adaptive
execution can still switch to a broadcast once the real size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's estimate of the size of ``df``, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def lookup(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its estimated size is within ``max_bytes``."""
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
