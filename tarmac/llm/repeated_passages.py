"""Passages of fifty words or more that an earlier document already holds."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import SPACED, Words, blocks

BATCH_BYTES = 8 << 20  # text handled by one group; groups grow in number, not in size
FIRST_ID = -(1 << 63)


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a window of words that a smaller doc_id holds too.

    Documents are dealt by doc_id range into batches of a few megabytes.  Every
    window of every document gets a Rabin-Karp hash; a batch sends each distinct
    hash once, to the task that counts this part of the hash range.  A hash seen
    in several batches is repeated in all but the first of them, and only those
    batches hear of it.  Back at the texts, repeated windows merge into maximal
    intervals, which are cut out.  A window common to all documents is thus sent
    once per batch, and no task holds more than a batch or one part of the range.

    Returns doc_id, n_words, removed (list of [begin, end) word intervals),
    n_removed, and text: the words that are left, joined by one space.  Words
    are runs of non-blank characters, compared as they are.  Null or empty texts
    have no words; texts shorter than the window lose nothing.  Rows with equal
    doc_id don't remove each other's words; a null doc_id comes before all others.
    Two different windows are taken for equal with a chance of 1 in 2**64.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(FIRST_ID)).alias("order_id"), F.col("doc_id").isNull().alias("no_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // BATCH_BYTES))
    cuts = rows.select(F.col("order_id").cast("double").alias("at")).approxQuantile("at", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    texts = (
        Bucketizer(splits=splits, inputCol="at", outputCol="batch")
        .transform(rows.withColumn("at", F.col("order_id").cast("double")))
        .select(F.col("batch").cast("int").alias("batch"), "order_id", "no_id", "text")
    )
    parts = n

    def hashes(table: pa.Table) -> pa.Table:
        _, _, _, found = _windows(table, window)
        found = np.unique(found)
        edges = np.searchsorted(_part(found, parts), np.arange(parts + 1))
        full = np.flatnonzero(np.diff(edges))
        batch = table["batch"][0].as_py()
        return pa.table({
            "part": pa.array(full, pa.int32()), "batch": pa.array(np.full(len(full), batch), pa.int32()),
            "hashes": pa.array([found[edges[i] : edges[i + 1]].tobytes() for i in full], pa.binary()),
        })

    def seen_before(table: pa.Table) -> pa.Table:
        table = table.sort_by("batch")
        each = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        batch = np.repeat(table["batch"].to_numpy(), [len(x) for x in each])
        found = np.concatenate(each)
        order = np.argsort(found, kind="stable")
        again = order[1:][found[order[1:]] == found[order[:-1]]]
        again = again[np.argsort(batch[again], kind="stable")]
        own, at = np.unique(batch[again], return_index=True)
        return pa.table({
            "batch": pa.array(own, pa.int32()),
            "hashes": pa.array([x.tobytes() for x in np.split(found[again], at[1:])][: len(own)], pa.binary()),
        })

    def cut(table: pa.Table, seen: pa.Table) -> pa.Table:
        return _cut(table, seen, window)

    earlier = (
        texts.groupBy("batch").applyInArrow(hashes, "part int, batch int, hashes binary")
        .groupBy("part").applyInArrow(seen_before, "batch int, hashes binary")
    )
    schema = "doc_id long, n_words long, removed array<array<int>>, n_removed long, text string"
    return texts.groupBy("batch").cogroup(earlier.groupBy("batch")).applyInArrow(cut, schema)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of the hash range, 0 to parts-1, that each hash falls in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _windows(table: pa.Table, window: int) -> tuple[list[pa.RecordBatch], np.ndarray, np.ndarray, np.ndarray]:
    """The rows in blocks; for each window its row, first word in that row, and hash."""
    kept, rows, begins, hashes, done = [], [], [], [], 0
    for block in blocks(table.to_batches(), "text"):
        words = Words(block["text"], SPACED)
        begin, found = words.windows(window)
        owner = words.owner[begin]
        kept.append(block)
        rows.append(owner + done)
        begins.append(begin - words.first[owner])
        hashes.append(found)
        done += block.num_rows
    return kept, *(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, begins, hashes))


def _cut(table: pa.Table, seen: pa.Table, window: int) -> pa.Table:
    table = table.sort_by("order_id")
    kept, row, begin, found = _windows(table, window)
    ids = table["order_id"].to_numpy()
    elsewhere = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in seen["hashes"].to_pylist())]))
    at = np.searchsorted(elsewhere, found)
    repeated = np.zeros(len(found), bool)
    inside = at < len(elsewhere)
    repeated[inside] = elsewhere[at[inside]] == found[inside]
    order = np.argsort(found, kind="stable")  # rows are in order of doc_id, so the first of equal hashes has the smallest
    new = np.ones(len(order), bool)
    new[1:] = found[order[1:]] != found[order[:-1]]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
    repeated[order] |= ids[row[order]] > ids[row[first]]
    row, begin = row[repeated], begin[repeated]
    edges = np.searchsorted(row, np.arange(len(ids) + 1))
    out = []
    texts = (x for block in kept for x in block["text"].to_pylist())
    no_id = table["no_id"].to_pylist()
    for i, text in enumerate(texts):
        words = text.encode().split()
        mine = begin[edges[i] : edges[i + 1]]
        removed = []
        if len(mine):
            gap = np.flatnonzero(np.diff(mine) > window)
            removed = [[int(a), int(b) + window] for a, b in zip(mine[np.r_[0, gap + 1]], mine[np.r_[gap, len(mine) - 1]])]
        left = np.ones(len(words), bool)
        for a, b in removed:
            left[a:b] = False
        rest = list(compress(words, left)) if removed else words
        out.append((None if no_id[i] else int(ids[i]), len(words), removed, len(words) - len(rest), b" ".join(rest).decode()))
    names = ("doc_id", "n_words", "removed", "n_removed", "text")
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int32())), pa.int64(), pa.string())
    columns = zip(*out) if out else [[] for _ in names]
    return pa.table({name: pa.array(list(x), kind) for name, kind, x in zip(names, kinds, columns)})
