"""Size-checked broadcast of small join sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides above this many rows are joined by shuffle instead of broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, rows: int | None = None
) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count is one small job over the (small) side; above the bound the join falls back to
    a shuffle join that Spark's adaptive execution may still convert at run time.  A caller
    that knows how many ``rows`` there are at most saves that job if they are few enough.
    """
    n = df.limit(max_rows + 1).count() if rows is None or rows > max_rows else rows
    return F.broadcast(df) if n <= max_rows else df
