"""Exact quantiles per group with linear interpolation, without buffering a group in memory.

For a group with ``n`` values sorted ascending, the p-quantile is the
interpolation at position ``(n - 1) * p`` (0-based) between the values at its
floor and ceiling ranks.  Values are first counted per (group, value) with
map-side combining, so repeats never travel twice; a running count over each
group's distinct values (a sort-based window that spills to disk, not an
in-memory buffer) gives every value its rank range, and the values at the
needed ranks are picked in one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    prefix: str = "q") -> DataFrame:
    """One row per group: ``n`` and ``<prefix><i>`` for each probability in ``probs``.

    Null values are ignored; groups without values are absent.
    """
    g = list(groups)
    hist = df.filter(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias("__c"))
    running = Window.partitionBy(*g).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("__hi", F.sum("__c").over(running)).withColumn("__lo", F.col("__hi") - F.col("__c"))
    sizes = hist.groupBy(*g).agg(F.sum("__c").alias("n"))
    with_n = ranked.join(sizes, g)
    picks = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(float(p))
        for side, rank in (("f", F.floor(pos)), ("c", F.ceil(pos))):
            hit = (F.col("__lo") <= rank) & (rank < F.col("__hi"))
            picks.append(F.max(F.when(hit, F.col(value))).alias(f"__{side}{i}"))
    picked = with_n.groupBy(*g, "n").agg(*picks)
    out = [F.col(c) for c in g] + [F.col("n")]
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"__f{i}"), F.col(f"__c{i}")
        out.append((lo + (hi - lo) * frac).alias(f"{prefix}{i}"))
    return picked.select(*out)
