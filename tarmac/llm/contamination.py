"""Documents that hold passages of benchmark items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import ALPHANUMERIC_LOWER, Words, blocks

GRAM = 5
NO_ID = -(1 << 63)
PASSAGES = "array<struct<item_id: string, text: string>>"


def fingerprints(words: Words, window: int, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed fingerprints: the text each belongs to, and its hash.

    Of all runs of :data:`GRAM` words inside a window, the one with the smallest
    hash is kept.  Two texts that share a whole window choose the same run in
    it, so every shared window shows in a shared fingerprint.  Items of fewer
    words than the window have one of the given ``lengths``; for these, every
    run of that length is kept.
    """
    begin, grams = words.windows(GRAM)
    owner = words.owner[begin]
    span = window - GRAM + 1
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    if len(grams) >= span:
        least = np.lib.stride_tricks.sliding_window_view(grams, span).min(axis=1)
        inside = owner[: len(least)] == owner[span - 1 :]
        least, whose = least[inside], owner[: len(inside)][inside]
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (whose[1:] != whose[:-1])
        owners.append(whose[new])
        found.append(least[new])
    for n in lengths:
        begin, runs = words.windows(n)
        owners.append(words.owner[begin])
        found.append(runs)
    return np.concatenate(owners), np.concatenate(found)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """How much of each document is made of passages of benchmark items.

    A passage is any ``window`` consecutive words of an item, or the whole item
    if it has fewer.  Words are runs of letters, digits and characters beyond
    ASCII, with A-Z taken as a-z.  Documents and items are joined on winnowed
    fingerprints; each pair found is then compared window by window on the
    whole texts, which gives the exact words covered.

    Returns doc_id, n_words, n_hit (words inside a passage), items (sorted ids,
    as strings, of items with a passage in the document), text_sha256 and
    contaminated: whether at least one word in ``share`` is hit.  Null texts have no words, and
    items without words match nothing.  An item without an id is listed as ''.
    Rows are judged one by one, also where they repeat a doc_id.
    """
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pa.record_batch({"n": pa.array(Words(block["text"], ALPHANUMERIC_LOWER).counts, pa.int64())})

    short = sorted(r.n for r in items.select("text").mapInArrow(count, "n long").where(F.col("n").between(1, window - 1)).distinct().collect())

    def prints(name: str):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "text"):
                owner, found = fingerprints(Words(block["text"], ALPHANUMERIC_LOWER), window, short)
                yield pa.record_batch({name: block[name].take(pa.array(owner)), "print": pa.array(found.view(np.int64))})
        return run

    of_items = items.mapInArrow(prints("item_id"), "item_id string, print long").distinct()
    of_docs = texts.select("key", "text").mapInArrow(prints("key"), "key long, print long")
    pairs = of_docs.join(of_items, "print").select("key", "item_id").distinct()
    candidates = pairs.join(items, "item_id").groupBy("key").agg(F.collect_list(F.struct("item_id", "text")).alias("passages"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = Words(block["text"], ALPHANUMERIC_LOWER)
            hits, named = np.zeros(block.num_rows, np.int64), []
            for i, passages in enumerate(block["passages"].to_pylist()):
                found, covered = set(), np.zeros(words.counts[i] + 1, np.int64)
                for passage in passages or ():
                    for begin, size in occurrences(words, i, passage["text"], window):
                        found.add(passage["item_id"])
                        np.add.at(covered, begin, 1)
                        np.add.at(covered, begin + size, -1)
                hits[i] = np.count_nonzero(np.cumsum(covered))
                named.append(sorted(found))
            yield pa.record_batch({"doc_id": block["doc_id"].cast(pa.int64()), "n_words": pa.array(words.counts, pa.int64()), "n_hit": pa.array(hits), "items": pa.array(named, pa.list_(pa.string())), "text_sha256": block["text_sha256"]})

    judged = (
        texts.join(candidates, "key", "left")
        .select("doc_id", "text", F.col("passages").cast(PASSAGES).alias("passages"), F.sha2("text", 256).alias("text_sha256"))
        .mapInArrow(confirm, "doc_id long, n_words long, n_hit long, items array<string>, text_sha256 string")
    )
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))


def occurrences(words: Words, i: int, passage: str, window: int) -> Iterator[tuple[np.ndarray, int]]:
    """Where windows of ``passage`` begin in text i, counted in its words, and their length."""
    item = Words(pa.array([passage]), ALPHANUMERIC_LOWER)
    size = min(window, int(item.counts[0]))
    first, last = words.first[i], words.first[i + 1]
    if size and last - first >= size:
        begin = np.arange(first, last - size + 1)
        here = np.flatnonzero(np.isin(words.runs(begin, begin + size), item.windows(size)[1]))
        if len(here):
            yield here, size
