"""Tables that persist: partition upserts, runs in any order, repeated and resumed refreshes."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F
from tarmac.operators.scd2 import scd2_merge, scd2_place, scd2_rebuild
from tarmac.plans.quality import booking_rule_report
from tarmac.sources.tables import materialize

SCHEMA = "id string, amount double, month date"
JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def files(path: str) -> dict[str, float]:
    found = (os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet"))
    return {os.path.relpath(f, path): os.stat(f).st_mtime_ns for f in found}


def rows(df) -> set:
    found = [tuple(r) for r in df.select("id", "amount", "month").collect()]
    assert len(found) == len(set(found))
    return set(found)


def random_runs(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(dt.datetime(2024, month, 1), key, draw.choice("xy"))
            for month in range(1, 6) for key in "abcdefgh" if draw.random() < 0.7]


@pytest.mark.parametrize("seed", range(3))
def test_runs_in_any_order_give_one_history(spark, tmp_path, seed):
    runs = spark.createDataFrame(random_runs(seed), "run_at timestamp, id string, name string")
    instants = [r[0] for r in runs.select("run_at").distinct().collect()]
    random.Random(seed).shuffle(instants)
    history, taken = None, []
    for i, at in enumerate([*instants, instants[0]]):  # the first one arrives twice
        new = runs.where(F.col("run_at") == F.lit(at))
        taken.append(at)
        so_far = runs.where(F.col("run_at").isin(taken))
        history = scd2_rebuild(new, "id", ["name"]) if history is None else scd2_place(history, so_far, new.select("id"), "id", ["name"])
        history = materialize(history, str(tmp_path / f"{i}"))
    assert sorted(map(tuple, history.collect()), key=repr) == sorted(map(tuple, scd2_rebuild(runs, "id", ["name"]).collect()), key=repr)


def test_merge_refuses_runs_older_than_the_history(spark):
    source = spark.createDataFrame([("a", "x")], "id string, name string")
    history = scd2_merge(None, source, "id", ["name"], "2025-01-01")
    assert scd2_merge(history, source, "id", ["name"], "2025-01-01").count() == 1
    with pytest.raises(Exception, match="older than the open version of id a"):
        scd2_merge(history, source, "id", ["name"], "2024-12-01").collect()
