"""Type-2 history: versions of each business key with validity bounds.

A history row is ``key, tracked..., valid_from, valid_to``; ``valid_to`` is
null for the open version.  Two equivalent ways to build it:

* :func:`scd2_merge` folds one extract run into an existing history.  It is
  the operator a scheduled job runs each time a run lands: only the open
  versions are joined with the run (one shuffle on the key), and closed
  versions pass through untouched.
* :func:`scd2_rebuild` derives the whole history from all runs at once with
  ``lag``/``lead`` over each key's appearances - one shuffle, used for
  back-fills and as an independent check of the fold.

Both compare tracked columns exactly and null-safely, only against the open
version, so A -> B -> A gives three versions; keys absent from a run keep
their open version; a null key fails the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.dedup import keep_first
from tarmac.operators.sizing import broadcast_if_small

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def require_keys(df: DataFrame, key: str, what: str) -> DataFrame:
    """Pass rows through; a null key fails the job with a named error."""
    return df.filter(
        F.when(F.col(key).isNotNull(), F.lit(True)).otherwise(
            F.raise_error(F.lit(f"{what}: null {key} in extract run"))
        )
    )


def backdate(history: DataFrame, key: str, valid_from: str) -> DataFrame:
    """``history`` with the first version of every key valid from the given instant on."""
    first = F.min(VALID_FROM).over(Window.partitionBy(key))
    start = F.when(F.col(VALID_FROM) == first, F.lit(valid_from).cast("timestamp")).otherwise(F.col(VALID_FROM))
    return history.withColumn(VALID_FROM, start)


def run_sources(
    rows: DataFrame,
    key: str,
    tracked: Sequence[str],
    run_col: str = "_ingested_at",
    tie_break: Sequence[str] = ("_source_file", "_line"),
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per (run, key): the row with the lowest ``tie_break`` in that run.

    ``rows`` must already hold cleaned values.  Output columns: ``run_at``,
    the key, the tracked columns, then ``keep``.
    """
    picked = keep_first(rows, [run_col, key], list(tie_break))
    return picked.select(
        F.col(run_col).alias("run_at"), key, *tracked, *keep
    )


def require_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """``df``, failing when it is read if two rows have the same ``key``."""
    repeated = F.raise_error(F.concat(F.lit(f"history merge: repeated {key} "), F.col(key).cast("string"))).cast("boolean")
    place = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_place", place).where(F.when(F.col("_place") == 1, True).otherwise(repeated)).drop("_place")


def scd2_merge(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    tracked: Sequence[str],
    as_of,
    distinct: bool = False,
) -> DataFrame:
    """Fold one run's source (one row per key) into ``history`` at ``as_of``.

    New keys open a version; a key whose open version differs in a tracked
    column has it closed at ``as_of`` and a new one opened; unchanged and
    absent keys are untouched.  A key that ``source`` repeats fails the merge, as
    it would open two versions at once.  So does a run older than an open version
    that it meets; :func:`scd2_place` takes such runs.  ``distinct`` tells that
    no key is repeated, which saves the check.
    """
    at = F.lit(as_of).cast("timestamp")
    src = require_keys(source.select(key, *tracked), key, "history merge")
    if not distinct:
        src = require_distinct_keys(src, key)
    if history is None:
        return src.select(key, *tracked, at.alias(VALID_FROM), F.lit(None).cast("timestamp").alias(VALID_TO))

    closed = history.filter(F.col(VALID_TO).isNotNull())
    open_ = history.filter(F.col(VALID_TO).isNull()).select(
        F.col(key), *[F.col(c).alias(f"o_{c}") for c in tracked], F.col(VALID_FROM).alias("o_from"),
        F.lit(True).alias("o_present"),
    )
    incoming = src.select(F.col(key), *[F.col(c).alias(f"s_{c}") for c in tracked], F.lit(True).alias("s_present"))
    joined = open_.join(incoming, key, "full_outer")
    has_old = F.col("o_present").isNotNull()
    has_new = F.col("s_present").isNotNull()
    changed = has_old & has_new & ~_same(tracked, "o_", "s_")
    late = has_new & ((F.col("o_from") > at) | (changed & (F.col("o_from") == at)))
    error = F.concat(F.lit(f"history merge: the run is older than the open version of {key} "), F.col(key).cast("string"))
    joined = joined.where(F.when(F.coalesce(late, F.lit(False)), F.raise_error(error).cast("boolean")).otherwise(True))

    old_version = F.when(
        has_old,
        F.struct(
            *[F.col(f"o_{c}").alias(c) for c in tracked],
            F.col("o_from").alias(VALID_FROM),
            F.when(changed, at).otherwise(F.lit(None).cast("timestamp")).alias(VALID_TO),
        ),
    )
    new_version = F.when(
        has_new & (changed | ~has_old),
        F.struct(
            *[F.col(f"s_{c}").alias(c) for c in tracked],
            at.alias(VALID_FROM),
            F.lit(None).cast("timestamp").alias(VALID_TO),
        ),
    )
    versions = joined.select(
        F.col(key),
        F.explode(F.filter(F.array(old_version, new_version), lambda v: v.isNotNull())).alias("v"),
    ).select(key, *[F.col(f"v.{c}").alias(c) for c in tracked], F.col(f"v.{VALID_FROM}"), F.col(f"v.{VALID_TO}"))
    return closed.select(key, *tracked, VALID_FROM, VALID_TO).unionByName(versions)


def scd2_rebuild(sources: DataFrame, key: str, tracked: Sequence[str], run_col: str = "run_at") -> DataFrame:
    """The history after folding every run of ``sources`` in time order.

    A key's appearance opens a version when it is the key's first or its
    tracked values differ from the previous appearance (which always equals
    the open version); each version ends where the next one starts.
    """
    src = require_keys(sources, key, "history rebuild")
    by_key = Window.partitionBy(key).orderBy(run_col)
    prev = src.select(
        key, run_col, *tracked,
        *[F.lag(c).over(by_key).alias(f"p_{c}") for c in tracked],
        F.lag(run_col).over(by_key).alias("p_run"),
    )
    starts = prev.filter(F.col("p_run").isNull() | ~_same(tracked, "", "p_"))
    versions = starts.select(
        key, *tracked, F.col(run_col).alias(VALID_FROM),
        F.lead(run_col).over(Window.partitionBy(key).orderBy(run_col)).alias(VALID_TO),
    )
    return versions


def scd2_place(history: DataFrame, runs: DataFrame, arrived: DataFrame, key: str, tracked: Sequence[str],
               run_col: str = "run_at") -> DataFrame:
    """``history`` after further runs arrived, whatever their place in time.

    ``runs`` holds the sources of all runs, the new ones included, and ``arrived``
    the distinct keys in the new ones.  A run between older ones can split a version,
    start it earlier or end what it brought itself where a later run sent the old
    values again, which no version shows.  So the versions of the keys that
    arrived are derived anew from all runs; other keys keep theirs.  The order in which runs
    arrive makes no difference, and a run that arrives twice changes nothing.
    """
    keys = broadcast_if_small(arrived.select(key))
    kept = history.join(keys, key, "left_anti").select(key, *tracked, VALID_FROM, VALID_TO)
    return kept.unionByName(scd2_rebuild(runs.join(keys, key, "left_semi"), key, tracked, run_col))


def classify_runs(sources: DataFrame, key: str, tracked: Sequence[str], run_col: str = "run_at") -> DataFrame:
    """Status of every (run, key) against the open version before the run.

    ``new`` when the key had no version yet, ``changed`` when a tracked column
    differs from the open version, else ``unchanged``.  Adds ``status``.
    """
    by_key = Window.partitionBy(key).orderBy(run_col)
    prev = sources.select(
        "*",
        *[F.lag(c).over(by_key).alias(f"p_{c}") for c in tracked],
        F.lag(run_col).over(by_key).alias("p_run"),
    )
    status = (
        F.when(F.col("p_run").isNull(), F.lit("new"))
        .when(~_same(tracked, "", "p_"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return prev.withColumn("status", status).drop(*[f"p_{c}" for c in tracked], "p_run")


def as_of_history(history: DataFrame, instant) -> DataFrame:
    """The history as it stood just before ``instant``.

    Versions opened at or after ``instant`` vanish and versions closed at or
    after it are open again; the fold is causal, so this equals folding only
    the runs before ``instant``.
    """
    at = F.lit(instant).cast("timestamp")
    return history.filter(F.col(VALID_FROM) < at).withColumn(
        VALID_TO, F.when(F.col(VALID_TO) < at, F.col(VALID_TO))
    )
