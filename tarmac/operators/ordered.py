"""Running values over a long ordered sequence without one global window.

A window ordered over a whole table runs in one task.  These operators cut
the order into buckets (for example landing days): a window per bucket does
the local work in parallel, and only one row per bucket crosses into the
single ordered window that carries values from bucket to bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_max(df: DataFrame, value: str, order: Sequence[str], bucket: Column, groups: Sequence[str] = (),
                 name: str = "previous_max") -> DataFrame:
    """Add the maximum of ``value`` over all earlier rows in ``order`` (null for none).

    ``bucket`` must be non-decreasing along ``order`` (e.g. the day of a
    timestamp that leads the order).  ``groups`` restart the sequence.
    """
    g = list(groups)
    with_bucket = df.withColumn("__bucket", bucket)
    in_bucket = Window.partitionBy(*g, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = with_bucket.withColumn("__local", F.max(value).over(in_bucket))
    per_bucket = with_bucket.groupBy(*g, "__bucket").agg(F.max(value).alias("__bmax"))
    across = Window.partitionBy(*g).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*g, "__bucket", F.max("__bmax").over(across).alias("__carry"))
    joined = local.join(carried, [*g, "__bucket"], "left")
    return joined.withColumn(name, F.greatest("__carry", "__local")).drop("__bucket", "__local", "__carry")


def max_gap(df: DataFrame, ts: str, bucket: Column, groups: Sequence[str] = ()) -> DataFrame:
    """Per group: the largest difference in seconds between consecutive ``ts`` values.

    Gaps inside a bucket come from a window per bucket; gaps across bucket
    boundaries from each bucket's first value and the previous bucket's last.
    Null for a group with a single value.
    """
    g = list(groups)
    with_bucket = df.withColumn("__bucket", bucket).withColumn("__t", F.col(ts).cast("double"))
    in_bucket = Window.partitionBy(*g, "__bucket").orderBy("__t")
    local = with_bucket.withColumn("__gap", F.col("__t") - F.lag("__t").over(in_bucket))
    per_bucket = local.groupBy(*g, "__bucket").agg(
        F.max("__gap").alias("__inner"), F.min("__t").alias("__first"), F.max("__t").alias("__last"))
    across = Window.partitionBy(*g).orderBy("__bucket")
    bounds = per_bucket.withColumn("__edge", F.col("__first") - F.lag("__last").over(across))
    return bounds.groupBy(*g).agg(F.greatest(F.max("__inner"), F.max("__edge")).alias("max_gap_seconds"))
