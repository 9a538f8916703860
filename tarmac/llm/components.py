"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.tables import materialize


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node) for every end of ``links`` (a, b).

    Each round points every node to its neighbour that comes first in a random
    order, follows that neighbour's own pointer too, and replaces both ends of
    every link by what they point to.  The centre of a star takes in all its
    neighbours at once, and chains shrink by a fixed share, so the number of
    rounds grows with the logarithm of the table at most.  Each round is written
    to ``folder``, where a lost executor's successors find it.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), f"{folder}/links-0")
    pointers = []
    while not links.isEmpty():
        n = len(pointers)
        order = F.struct(F.xxhash64("b", F.lit(n)), F.col("b").alias("node"))
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order)["node"].alias("to")).withColumnRenamed("a", "node")
        first = materialize(first, f"{folder}/first-{n}")
        second = first.select(F.col("node").alias("to"), F.col("to").alias("next"))
        # Two nodes that point at each other both take the smaller of them.
        last = F.when(F.col("next") == F.col("node"), F.least("node", "to")).otherwise(F.col("next"))
        pointers.append(materialize(first.join(second, "to").select("node", last.alias("to")), f"{folder}/pointers-{n}"))
        moved = links
        for end in ("a", "b"):
            moved = moved.join(pointers[-1].withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", f"{end}_")
        links = materialize(moved.select(F.col("a_").alias("a"), F.col("b_").alias("b")).where("a <> b").distinct(), f"{folder}/links-{n + 1}")
    if not pointers:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = pointers.pop().withColumnRenamed("to", "root")
    while pointers:
        above = roots.select(F.col("node").alias("to"), "root")
        roots = pointers.pop().join(above, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    roots = materialize(roots, f"{folder}/roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    smallest = materialize(smallest, f"{folder}/smallest")
    return roots.join(smallest, "root").select("node", "component")
