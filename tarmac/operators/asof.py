"""Point-in-time (as-of) lookup of dimension versions at date grain.

A fact row matches the version of its key whose validity covers the fact's
date: ``to_date(valid_from) <= at`` and (``valid_to`` is null or
``at < to_date(valid_to)``), in UTC.  Unmatched facts stay with null
attributes, so the join never changes the fact's row count when the history
is well formed (one version valid per key and day).

Join strategy, chosen per call:

* a dimension whose version count is at most ``broadcast_rows`` is broadcast
  (its size is checked first, never assumed);
* otherwise the join shuffles on the key.  Rows of hot keys - keys holding more
  than ``1 / hot_parts`` of the fact rows - are spread over SALTS tasks, each of
  which gets a copy of these keys' versions, so one hot passenger or flight never
  lands in a single task.  The fact is read once and joined once.

The key equality stays a top-level conjunct, so Spark plans a hash or
sort-merge join with the date range as a residual condition, never a nested
loop.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 500_000
DEFAULT_HOT_PARTS = 200
SALTS = 32


def _versions(dim: DataFrame, dim_key: str, take: Mapping[str, str]) -> DataFrame:
    return dim.select(
        F.col(dim_key).alias("__k"),
        F.to_date("valid_from").alias("__from"),
        F.to_date("valid_to").alias("__to"),
        F.col("valid_from").alias("__vf"),
        F.col("valid_to").alias("__vt"),
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )


def is_small(dim: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``broadcast_rows`` rows (counted, never assumed)."""
    return dim.limit(broadcast_rows + 1).count() <= broadcast_rows


def hot_keys(fact: DataFrame, key: str, hot_parts: int = DEFAULT_HOT_PARTS) -> list:
    """Keys holding more than ``1 / hot_parts`` of the rows; there are fewer than ``hot_parts``."""
    counts, total = fact.groupBy(key).count(), fact.count()
    return [r[0] for r in counts.filter(F.col(key).isNotNull() & (F.col("count") > max(total // hot_parts, 1))).collect()]


def _join(fact: DataFrame, versions: DataFrame, fact_key: str, at: str, known_before: str | None = None) -> DataFrame:
    f = fact.alias("__f")
    v = versions.alias("__v")
    to_date = F.col("__v.__to")
    cond = (F.col(f"__f.{fact_key}") == F.col("__v.__k")) & (F.col(f"__f.{at}") >= F.col("__v.__from"))
    if known_before is not None:
        # the history as it stood at the row's instant: later versions unseen,
        # versions closed after it still open
        instant = F.col(f"__f.{known_before}")
        cond = cond & (F.col("__v.__vf") < instant)
        to_date = F.when(F.col("__v.__vt") < instant, to_date)
    cond = cond & (to_date.isNull() | (F.col(f"__f.{at}") < to_date))
    if "__salt" in fact.columns:
        cond = cond & (F.col("__f.__salt") == F.col("__v.__salt"))
    out_cols = [c for c in versions.columns if not c.startswith("__")]
    return f.join(v, cond, "left").select("__f.*", *[F.col(f"__v.{c}") for c in out_cols])


def join_as_of(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    at: str,
    take: Mapping[str, str],
    dim_key: str | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_parts: int = DEFAULT_HOT_PARTS,
    small: bool | None = None,
    known_before: str | None = None,
    split_hot: bool = True,
    hot: list | None = None,
) -> DataFrame:
    """Left-join ``fact`` to the version of ``dim`` valid on ``fact[at]``.

    ``take`` maps dimension columns to the names they get in the output.
    ``known_before`` names a fact column holding an instant: each row then
    sees the history as it stood just before that instant (versions opened
    later are invisible, versions closed later are still open), so rows
    loaded at different times resolve in one join.
    ``small`` passes a size check the caller already made (True: broadcast;
    False: shuffle join with the hot-key split); None measures ``dim`` here.
    ``split_hot=False`` skips the hot-key split (a streaming ``fact`` cannot
    be counted up front; adaptive skew handling still applies per batch).
    ``hot`` passes hot keys found beforehand; None counts the keys of ``fact``,
    which should then be materialized, as should ``dim``.
    """
    versions = _versions(dim, dim_key or fact_key, take)
    if small is None:
        small = is_small(dim, broadcast_rows)
    if small:
        return _join(fact, F.broadcast(versions), fact_key, at, known_before)
    if hot is None:
        hot = hot_keys(fact, fact_key, hot_parts) if split_hot else []
    if not hot:
        return _join(fact, versions, fact_key, at, known_before)
    spread = F.pmod(F.xxhash64(*fact.columns), F.lit(SALTS)).cast("int")
    salted = fact.withColumn("__salt", F.when(F.col(fact_key).isin(hot), spread).otherwise(0))
    copies = F.when(F.col("__k").isin(hot), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return _join(salted, versions.withColumn("__salt", F.explode(copies)), fact_key, at, known_before).drop("__salt")
