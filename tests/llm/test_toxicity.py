"""The toxicity network: gradients, held-out texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.toxicity import INPUTS, WINDOW, Network, toxicity_score, train_toxicity

# Made-up words; those of the second list stand for insults, which take many endings.
PLAIN = ["bali", "toren", "misk", "ravo", "lendi", "oster", "quill", "danto", "fera", "plum"]
INSULTS = ["zorgh", "krux"]


def sentence(draw: random.Random, toxic: bool, n: int) -> str:
    words = [draw.choice(PLAIN) + draw.choice(PLAIN)[:3] for _ in range(n)]
    for _ in range(2 if toxic else 0):
        words[draw.randrange(n)] = draw.choice(INSULTS) + "".join(draw.choices("aeiourst", k=3))
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    rows = [(i, sentence(draw, i % 4 == 0, draw.randint(5, 300)), int(i % 4 == 0)) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    net = Network({k: v.astype(float) + 0.1 for k, v in Network.fresh(draw).parts.items()})
    x, present, slope = draw.standard_normal((5, 3, INPUTS)), np.ones((5, 3)), draw.standard_normal(3)
    present[3:, 1] = 0
    kept: list = []
    net.forward(x, present, kept)
    for name, grad in net.backward(x, kept, slope).items():
        part = net.parts[name]
        for at in [tuple(draw.integers(0, n) for n in part.shape) for _ in range(5)]:
            part[at] += 1e-5
            above = net.forward(x, present) @ slope
            part[at] -= 2e-5
            assert (above - net.forward(x, present) @ slope) / 2e-5 == pytest.approx(grad[at], abs=1e-6)
            part[at] += 1e-5


def test_held_out_texts(docs):
    labels = docs.select("doc_id", "toxic", F.lit("clash").alias("text")).where("doc_id % 5 <> 0")
    model = train_toxicity(docs.drop("toxic"), labels.unionByName(labels.limit(9)))
    found = docs.where("doc_id % 5 = 0").select("toxic", toxicity_score(docs, model).alias("score")).collect()
    right = sum((r.score >= 0.5) == bool(r.toxic) for r in found)
    assert len(found) == 120 and right >= 116


def test_odd_rows(spark, docs):
    model = train_toxicity(docs, docs.select("doc_id", "toxic"))
    insult, clean = "zorghart kruxaei ", "baliqui torenmis "
    texts = [None, "", " \n", clean * 40_000 + insult + clean * 9, clean * 40_000, insult, clean * (WINDOW // 2), clean]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, score int")
    scores = [r.found for r in rows.select(toxicity_score(rows, model).alias("found")).collect()]
    assert all(0 <= x <= 1 for x in scores)
    assert scores[0] == scores[1] == scores[2]
    assert scores[3] > 0.5 and scores[5] > 0.5 and max(scores[4], scores[6], scores[7]) < 0.5


def test_without_labels_of_both_kinds(spark, docs):
    for labels in (docs.select("doc_id", "toxic").where("toxic = 0"), docs.select("doc_id", "toxic").limit(0), docs.select(F.lit(None).cast("long").alias("doc_id"), "toxic")):
        model = train_toxicity(docs, labels)
        assert [r[0] for r in docs.limit(2).select(toxicity_score(docs, model)).collect()] == [0.5, 0.5]
    assert docs.limit(0).select(toxicity_score(docs, model)).collect() == []
