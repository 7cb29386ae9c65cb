"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension-like side may have to be broadcast.  The
# warehouse dimensions are reference files (tens to thousands of rows); a side
# above this bound is joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_rows(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> int:
    """Row count of ``df`` capped at ``limit + 1`` (reads at most that many rows)."""
    return df.limit(limit + 1).count()


def small_side(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast when its row count is known to be within ``limit``.

    ``rows`` is a known upper bound of the row count (for example the count of
    the file the frame was derived from).  When it is not given, the frame is
    counted up to the limit.  Beyond the limit the frame is returned as is and
    the planner chooses a shuffled join.
    """
    n = bounded_rows(df, limit) if rows is None else rows
    return F.broadcast(df) if n <= limit else df
