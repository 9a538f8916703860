"""Near copies and benchmark passages against brute force on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import near_copies as near
from tarmac.llm.components import components
from tarmac.llm.contamination import contamination
from tarmac.llm.near_copies import near_copies
from tests.llm.test_copies_and_passages import ODD_TEXTS


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def edited(words: list[str], pick: random.Random, edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"w{pick.randrange(10**6)}"
    return words


def families(seed: int) -> list[tuple]:
    """Made-up documents: originals, copies with a few to many words changed, and copies of copies."""
    pick = random.Random(seed)
    texts = []
    for size in (30, 80, 400):
        original = [f"W{pick.randrange(10**6)}" for _ in range(size)]
        chain = original
        for _ in range(40):
            texts.append(edited(original, pick, pick.randrange(0, max(2, size // 25))))
            chain = edited(chain, pick, size // 50 + 1)
            texts.append(chain)
    pick.shuffle(texts)
    return [(i * 3, " ".join(t)) for i, t in enumerate(texts)] + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS * 2)]


def groups_by_brute_force(rows: list[tuple]) -> dict:
    sets = {}
    for i, t in rows:
        words = lower(t).encode().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize("block", [1000, 20])
def test_near_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    rows = families(block)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1)).withColumn("band", F.lit(1))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs).collect()}
    assert got == groups_by_brute_force(rows)


def candidates(spark, place: int, signatures: np.ndarray, bands: np.ndarray, n: int, smallest: list[np.ndarray]) -> list[tuple]:
    """What the comparison inside a bucket finds for two made-up documents, 1 and 2."""
    rows = [(7, place, key, n, key, 1, *(bytearray(x.tobytes()) for x in (signatures[key - 1], bands[key - 1], smallest[key - 1]))) for key in (1, 2)]
    members = spark.createDataFrame(rows, "band long, place int, key long, n long, component long, parts int, signature binary, bands binary, smallest binary")
    return [tuple(r) for r in near.likely(members, 75).collect()]


def test_pair_meets_in_its_first_shared_band_though_bytes_of_an_earlier_one_agree(spark):
    signatures = np.zeros((2, 2 * near.HASHES), np.uint8)
    bands = np.arange(2 * near.BANDS, dtype=np.uint64).reshape(2, -1)
    bands[:, 5:] = 99
    smallest = [np.arange(100, dtype=np.uint32)] * 2
    assert candidates(spark, 5, signatures, bands, 100, smallest) == [(1, 2)]
    assert candidates(spark, 6, signatures, bands, 100, smallest) == []


def test_estimates_leave_room_for_unlucky_samples(spark):
    """Two large sets may be similar though 55 % of their signatures and 62 % of their smallest shingles agree."""
    signatures = np.zeros((2, 2 * near.HASHES), np.uint8)
    signatures[1, 70:] = 1
    bands = np.zeros((2, near.BANDS), np.uint64)
    x = np.arange(0, 2 * near.SMALLEST, 2, dtype=np.uint32)
    y = x.copy()
    y[1:240:4] += 1
    assert round(len(np.intersect1d(x, y)) / len(np.union1d(x, y)), 2) == 0.62
    assert candidates(spark, 0, signatures, bands, 1000, [x, y]) == [(1, 2)]


def test_near_copies_of_odd_tables(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c"), (None, "a b c"), (4, "a b C"), (4, "a b c"), (2, "A b c"), (7, None)]
    got = sorted(tuple(r) for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).fillna(-1).collect())
    assert got == [(-1, 1, -1, True), (-1, 1, -1, True), (2, 1, 2, True), (4, 1, 2, False), (4, 1, 2, False), (7, 0, 7, True)]


def test_components_of_chains_and_stars(spark, tmp_path):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(300, 400)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (9, 8), (8, 9)], "a long, b long")
    got = {r.node: r.component for r in components(links, f"file://{tmp_path}/c").collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 300 for i in range(300, 400)}, 500: 300, 8: 8, 9: 8}


def hits_by_brute_force(docs: list[tuple], items: list[tuple]) -> dict:
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    out = {}
    for i, t in docs:
        words, hit, named = words_of(t), set(), set()
        for name, text in items:
            item = words_of(text)
            size = min(13, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    named.add(str(name))
        out[i] = (len(words), len(hit), sorted(named), bool(hit) and 20 * len(hit) >= len(words))
    return out


def test_contamination_matches_brute_force(spark):
    pick = random.Random(3)
    text = lambda n, kinds: " ".join(pick.choice(["{}", "{},", "{}.\n"]).format(f"Wörd{pick.randrange(kinds)}") for _ in range(n))
    items = [(i, text(n, 500)) for i, n in enumerate([40, 25, 13, 14, 12, 7, 3, 1, 60])] + [(20, "a a a " * 9), (21, None), (22, " ,. "), (11, text(30, 500))]
    docs = []
    for i in range(60):
        body = text(pick.randrange(0, 400), 500).split()
        part = (pick.choice(items)[1] or "").split()
        begin = pick.randrange(0, 6)
        body[50:50] = part[begin : begin + pick.randrange(8, 60)]
        docs.append((i, " ".join(body)))
    docs += [(100 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(200, "A! a? " * 30)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("x")).withColumn("passages", F.lit(1))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(frame, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == hits_by_brute_force(docs, items)


def test_contamination_of_odd_tables(spark):
    none, some = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "x a b c"), (1, "a b"), (1, "a b c")], "doc_id long, text string")
    assert [r.n_hit for r in contamination(docs, none).collect()] == [0, 0, 0]
    assert sorted((r.doc_id or 0, r.n_hit) for r in contamination(docs, some).collect()) == [(0, 3), (1, 0), (1, 3)]
    assert contamination(docs.limit(0), some).count() == 0
