"""Operators on small hand-built inputs, including the documented edge cases.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac.functions import BOOKING_RULES, fail_fast, parse_amount, parse_iso_date, title_case
from tarmac.operators.asof import join_as_of
from tarmac.operators.dedup import keep_first
from tarmac.operators.scd2 import as_of_history, classify_runs, scd2_merge, scd2_rebuild
from tarmac.plans import silver
from tarmac.plans.history import _overlap_pairs
from tarmac.plans.pipeline import dimension_rows
from tarmac.sources.feeds import PASSENGERS
from tarmac.session import new_run_dir

T1 = dt.datetime(2025, 3, 1, 8, 0)
T2 = dt.datetime(2025, 3, 10, 9, 0)
T3 = dt.datetime(2025, 3, 10, 17, 0)
TRACKED = list(PASSENGERS.tracked)


def test_title_case(spark):
    rows = [("ann lee PHD",), ("anne-marie",), ("old town (north side)",), ("  two  spaces",), (None,)]
    out = spark.createDataFrame(rows, "s string").select(title_case("s").alias("t")).collect()
    assert [r.t for r in out] == ["Ann Lee Phd", "Anne-marie", "Old Town (north Side)", "  Two  Spaces", None]


def test_parsing(spark):
    amounts = ["12.50", " 7 ", "1,234.00", "n/a", "1.5d", "-3", "0", "--", "12.5.0", None, ".5", "1e3"]
    got = [r[0] for r in spark.createDataFrame([(a,) for a in amounts], "a string")
           .select(parse_amount("a")).collect()]
    assert got == [12.5, 7.0, None, None, None, -3.0, 0.0, None, None, None, 0.5, 1000.0]
    dates = ["2024-02-30", "2024/09/30", " 2025-07-01 ", "2025", "2024-02-29", "2024-1-05", None]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in dates], "d string")
           .select(parse_iso_date("d")).collect()]
    assert got == [None, None, dt.date(2025, 7, 1), None, dt.date(2024, 2, 29), None, None]


def _runs(spark):
    # K1 changes and reverts, K2 vanishes, K3 goes from null to a value, K4 appears late
    data = [
        (T1, "K1", "Peru"), (T2, "K1", "Kenya"), (T3, "K1", "Peru"),
        (T1, "K2", "Chile"),
        (T1, "K3", None), (T2, "K3", None), (T3, "K3", "Nepal"),
        (T2, "K4", "Fiji"), (T3, "K4", "Fiji"),
    ]
    df = spark.createDataFrame(data, "run_at timestamp, passenger_id string, nationality string")
    return df.select("run_at", "passenger_id", F.lit("Ann Lee").alias("name"), F.lit("Female").alias("gender"),
                     "nationality")


def _fold(spark, runs):
    history = None
    for (t,) in runs.select("run_at").distinct().orderBy("run_at").collect():
        src = runs.filter(F.col("run_at") == F.lit(t)).drop("run_at")
        history = _materialize(scd2_merge(history, src, "passenger_id", TRACKED, t))
    return history


def _materialize(df):
    path = new_run_dir(df.sparkSession, "test-table")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_scd2_fold_matches_rebuild_and_expectations(spark):
    runs = _runs(spark)
    folded = _fold(spark, runs)
    rebuilt = scd2_rebuild(runs, "passenger_id", TRACKED)
    assert _rows(folded) == _rows(rebuilt.select(*folded.columns))
    versions = {}
    for r in folded.collect():
        versions.setdefault(r.passenger_id, []).append((r.nationality, r.valid_from, r.valid_to))
    assert sorted(versions["K1"], key=lambda v: v[1]) == [("Peru", T1, T2), ("Kenya", T2, T3), ("Peru", T3, None)]
    assert versions["K2"] == [("Chile", T1, None)]
    assert sorted(versions["K3"], key=lambda v: v[1]) == [(None, T1, T3), ("Nepal", T3, None)]
    assert versions["K4"] == [("Fiji", T2, None)]


def test_classify_runs(spark):
    status = {(r.passenger_id, r.run_at): r.status
              for r in classify_runs(_runs(spark), "passenger_id", TRACKED).collect()}
    assert status[("K1", T2)] == "changed" and status[("K1", T3)] == "changed"
    assert status[("K3", T2)] == "unchanged" and status[("K4", T3)] == "unchanged"
    assert status[("K4", T2)] == "new"


def test_as_of_history_equals_fold_of_earlier_runs(spark):
    runs = _runs(spark)
    full = scd2_rebuild(runs, "passenger_id", TRACKED)
    early = scd2_rebuild(runs.filter(F.col("run_at") < F.lit(T3)), "passenger_id", TRACKED)
    assert _rows(as_of_history(full, T3)) == _rows(early.select(*full.columns))


def _bookings(spark):
    data = [
        ("b1", "K1", dt.date(2025, 2, 28)), ("b2", "K4", dt.date(2025, 3, 9)),
        ("b3", "K1", dt.date(2025, 3, 1)), ("b4", "K1", dt.date(2025, 3, 9)),
        ("b5", "K1", dt.date(2025, 3, 10)), ("b6", "K9", dt.date(2025, 3, 10)), ("b7", "K1", None),
    ]
    return spark.createDataFrame(data, "booking_id string, passenger_id string, booking_date date")


@pytest.mark.parametrize("mode", ["broadcast", "hot_split", "shuffle"])
def test_point_in_time_lookup(spark, mode):
    history = scd2_rebuild(_runs(spark), "passenger_id", TRACKED)
    dim = _materialize(dimension_rows(history, PASSENGERS))
    sk = {(r.passenger_id, r.valid_from): r.passenger_sk for r in dim.collect()}
    facts = _materialize(_bookings(spark))
    kwargs = {"broadcast": {}, "hot_split": {"broadcast_rows": 0, "hot_parts": 4},
              "shuffle": {"small": False, "split_hot": False}}[mode]
    out = join_as_of(facts, dim, "passenger_id", "booking_date", {"passenger_sk": "passenger_sk"}, **kwargs)
    got = {r.booking_id: r.passenger_sk for r in out.collect()}
    assert out.count() == facts.count()
    assert got["b1"] is None and got["b2"] is None  # dated before any version
    assert got["b3"] == sk[("K1", T1)] and got["b4"] == sk[("K1", T1)]
    assert got["b5"] == sk[("K1", T3)]  # the version opened and closed on 03-10 is unreachable
    assert got["b6"] is None and got["b7"] is None


def test_silver_steps_edge_cases(spark):
    schema = ("booking_id string, passenger_id string, flight_id string, airport_id string, amount string, "
              "booking_date string, _rescued_data string, _source_file string, _line int, _ingested_at timestamp")
    t0, t1 = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)
    rows = [
        (None, None, None, None, None, None, None, "f1", 2, t0),  # blank line
        ("B1", "P1", "F1", "A1", "10.00", "2025-02-30", None, "f1", 3, t0),  # impossible date kept as null
        ("B2", "P1", None, "A1", "5", "2025-02-01", None, "f1", 4, t0),  # only flight_id null
        ("B3", "P1", "F1", "A1", "0", "2025-02-01", None, "f1", 5, t0),
        ("B4", "P1", "F1", "A1", "abc", "2025-02-01", None, "f1", 6, t0),
        ("B1", "P1", "F1", "A1", "-1", "2025-02-02", None, "f2", 2, t1),  # invalid repeat of accepted B1
        ("B3", "P1", "F1", "A1", "9", "2025-02-02", None, "f2", 3, t1),  # valid repeat of rejected B3
        (None, "P2", "F2", "A2", "3", "2025-01-01", None, "f2", 4, t1),
        (None, "P2", "F2", "A2", "3", "2025-01-01", None, "f2", 4, t1),  # exact copy
    ]
    survivors = silver.booking_survivors(spark.createDataFrame(rows, schema))
    accepted = {r.booking_id: r for r in silver.accepted(survivors).collect()}
    rejected = sorted((r.booking_id or "", tuple(r.failed_rules)) for r in silver.rejected(survivors).collect())
    assert set(accepted) == {"B1"} and accepted["B1"].booking_date is None and accepted["B1"].amount == 10.0
    assert rejected == [("", ("rule1",)), ("B2", ("rule4",)), ("B3", ("rule5",)), ("B4", ("rule5",))]


def test_fail_fast_commits_nothing(spark):
    target = new_run_dir(spark, "test-strict")
    good = spark.createDataFrame([("B1", "P", "F", "A", 1.0)], "booking_id string, passenger_id string, "
                                 "flight_id string, airport_id string, amount double")
    fail_fast(good, BOOKING_RULES).write.mode("append").parquet(target)
    bad = good.union(spark.createDataFrame([("B2", "P", None, "A", 1.0)], good.schema))
    with pytest.raises(Exception, match="rule4"):
        fail_fast(bad, BOOKING_RULES).write.mode("append").parquet(target)
    assert spark.read.parquet(target).count() == 1


def test_overlap_sweep_matches_pairwise_count(spark):
    # a deliberately broken history: overlapping and duplicated intervals
    t = [dt.datetime(2025, 1, d) for d in range(1, 8)]
    rows = [("K", t[0], t[3]), ("K", t[1], t[2]), ("K", t[2], None), ("K", t[5], t[6]),
            ("J", t[0], t[1]), ("J", t[1], None), ("J", t[1], None)]
    df = spark.createDataFrame(rows, "passenger_id string, valid_from timestamp, valid_to timestamp")
    far = dt.datetime(9999, 1, 1)
    brute = 0
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[0] == b[0] and a[1] < (b[2] or far) and b[1] < (a[2] or far):
                brute += 1
    assert _overlap_pairs(df, "passenger_id").collect()[0][0] == brute


def test_forecast_recovers_weekly_pattern(spark):
    from tarmac.plans.approx import seasonal_forecast
    start = dt.date(2025, 1, 6)  # a Monday
    rows = []
    for i in range(70):
        day = start + dt.timedelta(days=i)
        rows.append(("A", day, 10 + day.weekday()))  # made-up weekly pattern
    daily = spark.createDataFrame(rows, "airport_id string, booking_date date, bookings long")
    out = seasonal_forecast(daily, "airport_id", "booking_date", "bookings", horizon_days=14)
    for r in out.collect():
        assert abs(r.forecast_bookings - 10 - r.forecast_date.weekday()) < 1e-9
    assert out.count() == 14


def test_data_dir_is_configured(data_dir):
    assert os.path.isdir(os.path.join(data_dir, "sf0.001"))


def test_bucketed_scans_match_brute_force(spark):
    from tarmac.operators.ordered import max_gap, previous_max
    base = dt.datetime(2025, 1, 1)
    # made-up landing times spread over several days, with ties and an empty value
    offsets = [0, 3, 3, 27, 50, 51, 51, 120, 121, 200]
    values = [5, None, 7, 1, 9, 2, 3, None, 4, 8]
    rows = [("e", f"f{i:02d}", base + dt.timedelta(hours=h), v) for i, (h, v) in enumerate(zip(offsets, values))]
    rows.append(("solo", "g00", base, 1))
    df = spark.createDataFrame(rows, "entity string, file string, at timestamp, v long")
    scanned = {r.file: r.previous_max for r in
               previous_max(df, "v", ["at", "file"], F.to_date("at"), ["entity"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[2], r[1]))
    for i, r in enumerate(ordered):
        earlier = [x[3] for x in ordered[:i] if x[0] == r[0] and x[3] is not None]
        assert scanned[r[1]] == (max(earlier) if earlier else None)
    gaps = {r.entity: r.max_gap_seconds for r in max_gap(df, "at", F.to_date("at"), ["entity"]).collect()}
    assert gaps["e"] == max(b - a for a, b in zip(offsets, offsets[1:])) * 3600.0
    assert gaps["solo"] is None


def test_exact_quantiles_match_brute_force(spark):
    from tarmac.operators.quantiles import exact_quantiles
    import random
    rng = random.Random(7)
    rows = [("hub", float(rng.randint(1, 40))) for _ in range(301)] + [("one", 5.0), ("two", 1.0), ("two", 4.0)]
    rows += [("hub", None)]  # ignored
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in ("hub", "one", "two"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        for i, p in enumerate(probs):
            pos = (len(vals) - 1) * p
            lo, hi = vals[int(pos // 1)], vals[min(int(-(-pos // 1)), len(vals) - 1)]
            assert abs(got[g][f"q{i}"] - (lo + (hi - lo) * (pos - pos // 1))) < 1e-9


@pytest.mark.parametrize("mode", ["broadcast", "shuffle"])
def test_fact_plan_has_no_nested_loop_or_python(spark, sf, mode):
    from tarmac.plans.pipeline import Build, resolve_keys
    from tarmac.sources.feeds import DIMENSIONS
    build = Build(spark, sf, "test-plan")
    dims = {s.entity: build.dimension(s) for s in DIMENSIONS}
    small = {s.entity: mode == "broadcast" for s in DIMENSIONS}
    facts = build.silver_bookings.select("booking_id", "passenger_id", "flight_id", "airport_id", "amount",
                                         "booking_date")
    plan = resolve_keys(facts, dims, carry=True, small=small, split_hot=False)._jdf.queryExecution() \
        .executedPlan().toString()
    for bad in ("NestedLoopJoin", "CartesianProduct", "EvalPython", "PythonUDF"):
        assert bad not in plan
    assert any(j in plan for j in ("BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin"))


def test_amount_that_does_not_fit_is_an_error(spark):
    from tarmac.functions import money_total
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        spark.createDataFrame([(150_000_000.0,), (5.0,)], "amount double").agg(money_total("amount")).collect()


def test_backtest_on_a_known_series(spark):
    """Made-up bookings: one airport repeats its week exactly, another only had bookings long ago."""
    from tarmac.plans.approx import backtest
    start = dt.date(2025, 1, 6)
    rows = [("A", start + dt.timedelta(days=i), 10 + i % 7) for i in range(98)] + [("B", start, 7)]
    got = {r.airport_id: r for r in backtest(spark.createDataFrame(rows, "airport_id string, booking_date date, bookings long")).collect()}
    assert got["A"].actual_bookings == 4 * 91 and abs(got["A"].forecast_bookings - 4 * 91) < 1e-6 and got["A"].rmse < 1e-6
    assert got["B"].actual_bookings == 0 and 0 < got["B"].forecast_bookings < 4 and got["B"].naive_rmse == 0


def test_fact_reads_its_rows_once_beside_large_dimensions(spark, sf):
    """Hot keys are spread inside one join for each dimension."""
    from tarmac.plans.pipeline import Build, resolve_keys
    from tarmac.sources.feeds import DIMENSIONS
    build = Build(spark, sf, "test-hot-plan")
    dims = {s.entity: build.dimension(s) for s in DIMENSIONS}
    facts = build.silver_bookings.select("booking_id", "passenger_id", "flight_id", "airport_id", "amount", "booking_date")
    large = resolve_keys(facts, dims, small={s.entity: False for s in DIMENSIONS})
    plan = large._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1 + len(dims) and plan.count("Join") == len(dims)
    assert large.exceptAll(resolve_keys(facts, dims)).count() == 0 and large.count() == facts.count()


def test_backdated_history_and_flight_changes(spark, sf):
    from tarmac.plans import history, star
    plain, back = star.fact_bookings(spark, sf), star.fact_backdated_history(spark, sf)
    both = plain.alias("p").join(back.alias("b"), "booking_id")
    assert both.count() == plain.count() == back.count()
    assert both.filter("p.flight_sk is not null and b.flight_sk is null").count() == 0
    assert back.filter("airport_sk is not null").count() > plain.filter("airport_sk is not null").count()
    notices = star.flight_change_notices(spark, sf).collect()
    assert notices and all(("flight_date" in r.changed.split(",")) == (r.booked_flight_date != r.current_flight_date) for r in notices)
    conflicts = history.extract_key_conflicts(spark, sf).collect()
    assert conflicts and all(r.lines >= max(2, r.variants) for r in conflicts)


def test_history_merge_fails_on_a_repeated_key(spark):
    source = spark.createDataFrame([("p1", "a"), ("p2", "b"), ("p1", "c")], "id string, name string")
    with pytest.raises(Exception, match="repeated id p1"):
        scd2_merge(None, source, "id", ["name"], "2025-01-01").collect()
    history = scd2_merge(None, source.where("name <> 'c'"), "id", ["name"], "2025-01-01")
    with pytest.raises(Exception, match="repeated id p1"):
        scd2_merge(history, source, "id", ["name"], "2025-02-01").collect()


def test_keeping_one_row_per_key_sorts_nothing_before_the_shuffle(spark, tmp_path):
    spark.createDataFrame([("a", 1, 2), ("a", 2, 1), (None, 1, 1), (None, 1, 1), (None, 2, 1)], "k string, line int, at int").write.parquet(f"{tmp_path}/t")
    kept = keep_first(spark.read.parquet(f"{tmp_path}/t"), ["k"], ["at"], null_identity=["line"])
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
    assert sorted(map(str, kept.collect())) == sorted(map(str, kept.sparkSession.createDataFrame(
        [("a", 2, 1), (None, 1, 1), (None, 2, 1)], "k string, line int, at int").collect()))
