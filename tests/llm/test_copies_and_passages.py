"""Exact copies and repeated passages against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tarmac.llm import repeated_passages as passages
from tarmac.llm.exact_copies import exact_copies
from tarmac.llm.repeated_passages import repeated_passages

ODD_TEXTS = ["", None, " ", "one", "Straße ñandú 中文 words", "a  b\tc\nd", "x " * 30_000]


def rows_of_text(seed: int, n: int) -> list[tuple]:
    """Made-up texts over few words, so that passages repeat within and across documents."""
    pick = random.Random(seed)
    passage = [pick.choice("abcdef") for _ in range(40)]
    rows = []
    for i in range(n):
        words = [pick.choice("abcdefgh") for _ in range(pick.randrange(0, 60))]
        if i % 3 == 0:
            at = pick.randrange(0, 20)
            words[5:5] = passage[at : at + pick.randrange(5, 20)]
        rows.append((i * 7 % 101, pick.choice([" ", "\n", "  "]).join(words)))
    return rows + [(200 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(300 + i, t) for i, t in enumerate(ODD_TEXTS)]


def test_copies_keep_the_largest_id(spark):
    rows = [(5, "same"), (9, "same"), (9, "same"), (7, "other"), (3, None), (4, ""), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("mark", F.lit(1)).withColumn("keep_id", F.lit("x"))
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(docs).collect()}
    assert got == {(5, 9, 3, False), (9, 9, 3, True), (7, 7, 1, True), (3, 4, 2, False), (4, 4, 2, True), (None, None, 1, True)}


def test_texts_that_share_a_hash_stay_apart(spark):
    rows = rows_of_text(1, 40)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weak = lambda text: F.length(text) % 2
    got = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in exact_copies(docs, content_hash=weak).collect()}
    same = {}
    for i, t in rows:
        same.setdefault(t or "", []).append(i)
    assert got == {i: (max(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in same.items() for i in ids}


def test_copies_of_an_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def brute_force(rows: list[tuple], window: int) -> dict:
    first = {}
    split = {i: (t or "").encode().split() for i, t in rows}
    for i, words in split.items():
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            first[key] = min(i, first.get(key, i))
    out = {}
    for i, words in split.items():
        gone = {at + k for at in range(len(words) - window + 1) if first[tuple(words[at : at + window])] < i for k in range(window)}
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


@pytest.mark.parametrize("batch_bytes", [200, 8 << 20])
def test_passages_match_brute_force(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(passages, "BATCH_BYTES", batch_bytes)
    rows = rows_of_text(2, 60)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("batch", F.lit("x"))
    got = repeated_passages(docs, window=6).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == brute_force(rows, 6)
    assert all(sum(b - a for a, b in r.removed) == r.n_removed for r in got)


def test_passages_of_odd_tables(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    twice = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "a b c d")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeated_passages(twice, window=3).collect())
    assert got == [(0, 0), (1, 3), (1, 3), (2, 3)]
