"""What each of several filters removes, for every order in which they could be applied.

A document is reduced to the set of filters that it fails, a *mask*.  Documents are
counted by part of the corpus and mask; all that follows works on these few counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.tables import materialize

FILTERS = "ABCDE"
COUNTS = ("documents", "good", "toxic")


def survivors(cells: np.ndarray, n: int) -> np.ndarray:
    """How many documents pass every filter of a set, for each of the 2**n sets.

    ``cells`` has one row per mask; the result one row per set.  The sets are
    visited in Gray code order, so that each step switches a single filter on
    or off.  A counter per mask tells how many active filters it fails; where
    that reaches or leaves zero, the mask's documents return or go.
    """
    masks, failed = np.arange(1 << n), np.zeros(1 << n, int)
    left, active = cells.sum(axis=0), 0
    out = np.empty_like(cells)
    out[0] = left
    for step in range(1, 1 << n):
        bit = step & -step
        active ^= bit
        hit = (masks & bit) > 0
        if active & bit:
            left = left - cells[hit & (failed == 0)].sum(axis=0)
            failed[hit] += 1
        else:
            failed[hit] -= 1
            left = left + cells[hit & (failed == 0)].sum(axis=0)
        out[active] = left
    return out


def audit_rows(cells: np.ndarray, filters: Sequence[str]) -> list[tuple]:
    """For each order and step: kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley."""
    n = len(filters)
    left, everything = survivors(cells, n), (1 << n) - 1
    failing = left[0, 0] - left[1 << np.arange(n), 0]
    unique = left[everything ^ (1 << np.arange(n)), 0] - left[everything, 0]
    rows, shapley = [], np.zeros(n, np.int64)
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed, good, toxic = left[before] - left[after]
            shapley[i] += removed
            rows.append((order, step, i, left[after, 0], removed, failing[i] - removed, unique[i], good, toxic))
            before = after
    return [("".join(filters[k] for k in order), step, *map(int, counts), int(shapley[i])) for order, step, i, *counts in rows]


def failures(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, part) as doc_id, part, ``mask`` of the failed filters A to D, and a digest of the text."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    measured = docs.select(
        "doc_id", "part", words.alias("words"), F.length(text).alias("length"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"),
        text.rlike(r"[#$%&*|]").alias("symbols"), F.unhex(F.sha2(text, 256)).alias("digest"))
    counted = measured.withColumns({"n": F.size("words"), "distinct": F.size(F.array_distinct("words"))}).drop("words")
    fails = [F.col("n") < 50, 100 * F.col("distinct") < 65 * F.col("n"), 100 * F.col("capitals") > 5 * F.col("length"), F.col("symbols")]
    mask = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    return counted.select("doc_id", "part", mask.alias("mask"), "digest")


def filter_audit(docs: DataFrame, labels: DataFrame, path: str, part: str = "source") -> DataFrame:
    """What filters A to E remove from each part of the corpus, in all 120 orders.

    A fails texts of under 50 words, B those with under 65% distinct words, C
    those with over 5% capitals A-Z, D those that hold any of ``#$%&*|`` and E those
    equal to the text of a smaller doc_id.  Null texts are empty; rows without
    ``part`` form the part ''.  Of equal texts, one row passes E: the one with the smallest doc_id,
    one of them if rows repeat it, and one without doc_id only if all lack it.
    ``labels`` has doc_id, quality and toxic; a document labelled more than once
    counts with the highest.  Returns part, filter_order, step and the counts of
    :func:`audit_rows`, no row for an empty table.  The masks are written to ``path``, so
    that texts are read once.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    masks = materialize(failures(rows), path)
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(k) for c, k in (("quality", "good"), ("toxic", "toxic"))])
    marked = masks.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    keys, one = ["part", "mask"], F.lit(1).alias("documents")
    # all rows of a text but its first fail E too; equal texts have equal masks
    copy = (F.col("mask") + 16).alias("mask")
    first = marked.groupBy("digest").agg(F.min("mask").alias("mask"), F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "part", "good", "toxic")).alias("first"))
    first = first.select("mask", "first.*")
    cells = marked.groupBy(*keys).agg(F.count("*").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")).select("part", copy, *COUNTS)
    moved = first.select("part", "mask", one, "good", "toxic").unionByName(first.select("part", copy, (-one).alias("documents"), (-F.col("good")).alias("good"), (-F.col("toxic")).alias("toxic")))
    cells = cells.unionByName(moved).groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])

    def walk(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in groups:
            for name, found in zip(batch["part"], batch["cells"]):
                table = np.zeros((1 << len(FILTERS), len(COUNTS)), np.int64)
                for cell in found:
                    table[cell["mask"]] = [cell[c] for c in COUNTS]
                yield pd.DataFrame([(name, *row) for row in audit_rows(table, FILTERS)], columns=columns)

    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells"))  # at most 32 cells each
    return parts.mapInPandas(walk, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns[3:]))
