"""Dimension joins with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when a count proves it is at most this many
# rows; bigger ones are joined by shuffle, co-partitioned on the join key.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only if it holds at most ``max_rows`` rows."""
    n = dim.count()
    return F.broadcast(dim) if n <= max_rows else dim
