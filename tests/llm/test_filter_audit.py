"""The filter audit against applying every order of filters to every document."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tarmac.llm.filter_audit import filter_audit

WORDS = re.compile(r"[^ \t-\r]+")


def brute_force(docs: list[tuple], labels: dict) -> set[tuple]:
    firsts: dict[str, int] = {}
    for i, text, _ in docs:
        firsts[text or ""] = min(i, firsts.get(text or "", i))

    def fails(i, text):
        text = text or ""
        words = WORDS.findall(text)
        return {f for f, x in (("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)), ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)),
                               ("D", re.search(r"[#$%&*|]", text)), ("E", firsts[text] < i)) if x}

    out = []
    for part in {p or "" for _, _, p in docs}:
        mine = [(i, fails(i, t)) for i, t, p in docs if (p or "") == part]
        shapley, rows = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [x for x in left if f in x[1]], [x for x in left if f not in x[1]]
                shapley[f] += len(gone)
                rows.append((f, part, "".join(order), step, len(left), len(gone), sum(f in x[1] for x in mine) - len(gone), sum(x[1] == {f} for x in mine),
                             sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone)))
        out += [(*row[1:], shapley[row[0]]) for row in rows]
    return set(out)


def test_equals_brute_force(spark, tmp_path):
    draw, docs = random.Random(1), [(1, None, None), (2, "", "a"), (3, "", None), (4, " \x1cx y é" * 60, "a"), (5, "ABC " * 90_000, "b")]
    for i in range(6, 150):
        kinds = draw.choice([5, 40, 2000])
        text = draw.choice([" ", "\n", "\t "]).join(draw.choice(["w", "W", "ü"]) + str(draw.randrange(kinds)) for _ in range(draw.choice([10, 49, 50, 51, 80])))
        docs.append((i, draw.choice([text, text + "#", draw.choice(docs)[1]]), draw.choice(["a", "b", None])))
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 150, 2)}
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, mask string")
    marks = spark.createDataFrame([(i, *x, "x") for i, x in labels.items()] + [(None, 1, 1, "x"), (6, *labels[6], "x")], "doc_id long, quality int, toxic int, part string")
    found = [tuple(r) for r in filter_audit(table, marks, str(tmp_path / "masks")).collect()]
    assert len(found) == 3 * 600
    assert set(found) == brute_force(docs, labels)


def test_repeated_rows_unknown_ids_and_empty_tables(spark, tmp_path):
    schema = "doc_id long, text string, source string"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = spark.createDataFrame([(1, "t", "a"), (1, "t", "a"), (None, "t", "a"), (None, "u", "a")], schema)
    last = filter_audit(rows, labels, str(tmp_path / "1")).where("filter_order = 'EABCD' and step = 1").first()
    assert (last["kept"], last["removed"]) == (2, 2)
    assert filter_audit(rows.limit(0), labels, str(tmp_path / "2")).collect() == []
