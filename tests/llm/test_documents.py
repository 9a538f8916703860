"""What the jobs report of each document, against a plain comparison of all texts.  All texts are made up."""

from __future__ import annotations

import os
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import queries

SPACED, LETTERS = re.compile(r"[^ \t-\r]+"), re.compile(r"[^\x00-/:-`{-\x7f]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    draw = random.Random(8)
    return [(f"q{i}", " ".join(f"b{draw.randrange(500)}" for _ in range(n))) for i, n in enumerate([5, 13, 30, 40, 1])] + [("empty", ""), ("none", None)]


@pytest.fixture(scope="module")
def texts(items) -> dict:
    draw = random.Random(4)
    prose = lambda n: [draw.choice(["été", "The", "the", "of", "x1", "don't"]) + str(draw.randrange(3000)) for _ in range(n)]
    found = [None, "", " \n ", "One", "one", "a b c d", "A B c  d", " ".join(prose(30_000))]
    shared = prose(70)
    for _ in range(12):
        words = prose(draw.randint(60, 400))
        found.append(" ".join(words))
        found += [found[-1]] * draw.randint(0, 2)
        found.append(" ".join(words[:-1] + ["changed"]))
        found.append(" ".join(prose(20) + shared[draw.randint(0, 15):] + prose(9)))
        found.append(" ".join(prose(draw.choice([10, 900]))) + ", " + (draw.choice(items)[1] or "") + ".")
    draw.shuffle(found)
    return dict(enumerate(found, 3))


@pytest.fixture(scope="module")
def folder(spark, texts, items, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*d, "x") for d in texts.items()], "doc_id long, text string, source string").repartition(5).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def found(job, spark, folder, columns: int) -> dict:
    return {r[0]: tuple(r)[1:columns] for r in job(spark, folder).collect()}


def test_exact_copies(spark, folder, texts):
    alike = {}
    for i, text in texts.items():
        alike.setdefault(text or "", []).append(i)
    want = {i: (max(alike[t or ""]), len(alike[t or ""]), i == max(alike[t or ""]), digest(t or "")) for i, t in texts.items()}
    assert found(queries.document_copies, spark, folder, 5) == want


def test_near_copies(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = SPACED.findall(lower(text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    assert len(set(group.values())) < len(texts) - 10
    assert found(queries.document_near_copies, spark, folder, 4) == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_contamination(spark, folder, texts, items):
    windows = {}
    for name, text in items:
        words = LETTERS.findall(lower(text or ""))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(name)
    want = {}
    for i, text in texts.items():
        words, hit, held = LETTERS.findall(lower(text or "")), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if names := windows.get(tuple(words[k : k + n])):
                    hit |= set(range(k, k + n))
                    held |= names
        want[i] = (len(words), len(hit), len(held), digest(",".join(sorted(held))), 0 < len(hit) and 20 * len(hit) >= len(words))
    assert {x[-1] for x in want.values()} == {True, False}
    assert found(queries.document_contamination, spark, folder, 6) == want


def test_repeated_passages(spark, folder, texts):
    first, want = {}, {}
    for i, text in texts.items():  # ascending ids
        words = SPACED.findall(text or "")
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
        gone = {p for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for p in range(k, k + 50)}
        want[i] = (len(words), len(gone), digest(" ".join(w for p, w in enumerate(words) if p not in gone)))
    assert sum(n for _, n, _ in want.values()) > 1000
    assert found(queries.document_passages, spark, folder, 4) == want


def test_token_ids_and_files(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    want = {i: (len(x), digest(",".join(map(str, x))), digest(library.decode(x, skip_special_tokens=False))) for i, x in ids.items()}
    assert found(queries.document_token_ids, spark, folder, 4) == want
    start, files = 0, {}
    for i in sorted(ids):
        whole = np.array([*ids[i], 0], "<u4")
        files[i] = (start, len(whole), zlib.crc32(whole.tobytes()))
        start += len(whole)
    assert found(queries.document_token_files, spark, folder, 4) == files
