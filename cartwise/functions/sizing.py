"""Size-checked broadcast: broadcast a side only when its planned size is bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (planned bytes) ever hinted for broadcast.  Above it the join is
# left to a shuffle join, with adaptive execution splitting skewed partitions.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def planned_size(df: DataFrame) -> int | None:
    """Optimizer's size estimate of ``df`` in bytes, or None when unavailable."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    size = planned_size(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df
