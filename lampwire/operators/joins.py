"""Join helpers that keep the big side where it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit under which a dimension-like side (cursors, declared topics,
# per-topic counts) is broadcast.  Above it the join stays a shuffle join and
# adaptive execution's skew handling splits hot keys of the big side.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(side)`` when it has at most ``max_rows`` rows, else ``side`` unchanged.

    The check runs a count of ``side`` -- meant for small, aggregated tables
    whose size depends on configuration (groups, partitions, topics), never
    on the record volume.
    """
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side
