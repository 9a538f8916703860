"""Keep one row per key by an explicit order.

Both operators shuffle once on the key and rank rows inside each key with a
window.  The shuffle is asked for explicitly: Spark would otherwise thin out
repeated rows before it, for which every task sorts all that it has read, and
the memory of a task would grow with the size of an input split.

Rows whose key is null are never one group: each is told apart by identity
columns (its file and line), so a feed with many null keys does not send them
all to one task, and exact copies (same file and line) still collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last() if descending else col.asc_nulls_first())
    return out


def _partition(keys: Sequence[str], null_identity: Sequence[str]) -> list[Column]:
    parts: list[Column] = [F.col(k) for k in keys]
    if null_identity:
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        parts += [F.when(any_null, F.col(c)) for c in null_identity]
    return parts


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    null_identity: Sequence[str] = (),
    rank_col: str | None = None,
) -> DataFrame:
    """One row per key: the least by ``order_by`` (ascending, nulls first)."""
    return _keep(df, keys, order_by, null_identity, descending=False, rank_col=rank_col)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    null_identity: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the greatest by ``order_by``."""
    return _keep(df, keys, order_by, null_identity, descending=True, rank_col=None)


def _keep(df, keys, order_by, null_identity, descending, rank_col):
    parts = {f"__part{i}": part for i, part in enumerate(_partition(keys, null_identity)[len(keys):])}
    name, by = rank_col or "__rank", [*keys, *parts]
    # keys often begin alike; with their hash in front, the sort seldom compares whole rows
    w = Window.partitionBy("__hash", *by).orderBy(*_order(order_by, descending))
    dealt = df.withColumns(parts).repartition(*by).withColumn("__hash", F.xxhash64(*by))
    ranked = dealt.withColumn(name, F.row_number().over(w))
    kept = ranked.filter(F.col(name) == 1).drop("__hash", *parts)
    return kept if rank_col else kept.drop(name)


def rank_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    null_identity: Sequence[str] = (),
    name: str = "rank_in_key",
) -> DataFrame:
    """Add the 1-based position of each row within its key (all rows kept)."""
    w = Window.partitionBy(*_partition(keys, null_identity)).orderBy(*_order(order_by, False))
    return df.withColumn(name, F.row_number().over(w))
