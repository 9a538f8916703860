"""Size-checked broadcasts.

A side is broadcast only after its row count is measured against a limit;
beyond it the caller's join stays a shuffle join (which adaptive execution
may still convert once it has measured the real size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The count runs ``df`` once; pass a cheap or materialized side.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
