"""Broadcasting only what is proven small.

``bounded_broadcast`` materialises a small side in the shared checkpoint folder
(which also cuts its lineage), counts it, and marks it for broadcast only when
the count is within the bound; beyond it the join falls back to a shuffle join,
where adaptive execution still splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor by default.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else ``df`` as is.

    Without a checkpoint folder the small side is counted in place and
    recomputed by the join.
    """
    small = df.checkpoint(eager=True) if df.sparkSession.sparkContext.getCheckpointDir() else df
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small
