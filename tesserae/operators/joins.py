"""Join helpers: broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import StorageLevel

# Rows of a lookup table that may be broadcast to every executor.  A long key in a
# broadcast hash relation costs a few dozen bytes, so this keeps a broadcast in the
# tens of megabytes.  Larger lookups use a shuffle join instead.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    The lookup side is cached (memory, spilling to disk) and counted, so the count
    does not recompute its plan and the join reads the cached rows; a lost executor
    recomputes its cached part from the plan.  Above the bound the frame is returned
    without a hint and the planner (with adaptive execution) picks a shuffle join.
    """
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = stored.limit(max_rows + 1).count()
    return F.broadcast(stored) if n <= max_rows else stored
