"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension-side tables (campaigns, goal weights) are broadcast only below this
# many rows; above it the planner's shuffled join (with AQE) takes over.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven to hold at most ``max_rows`` rows.

    The check runs ``limit(max_rows + 1).count()``, which stops reading once the
    bound is exceeded, so it stays cheap even when the side is large.  The
    returned frame remembers its outcome, so passing it on does not re-check.
    """
    if getattr(df, "_size_checked", False):
        return df
    n = df.limit(max_rows + 1).count()
    out = F.broadcast(df) if n <= max_rows else df
    out._size_checked = True
    return out
