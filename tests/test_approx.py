"""Approximate summaries checked against exact values computed from the same rows."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tarmac.plans import approx
from tarmac.plans.pipeline import Build


def _rank_ok(values, p, v, slack=0.01):
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return at_most >= (p - slack) * n and below <= (p + slack) * n


def test_distinct_passengers_within_five_percent(spark, sf):
    est = {r.airport_id: r.passengers_estimate for r in approx.approx_distinct_passengers_by_airport(spark, sf).collect()}
    exact = {r.airport_id: r.n for r in Build(spark, sf, "test-approx").silver_bookings.groupBy("airport_id")
             .agg(F.count_distinct("passenger_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 0.5)


def test_amount_quantiles_rank_error(spark, sf):
    out = approx.approx_amount_quantiles_by_airline(spark, sf).collect()
    resolved = Build(spark, sf, "test-approx-q").resolved
    groups = defaultdict(list)
    for r in resolved.select("v_airline", "amount").collect():
        groups[r.v_airline].append(r.amount)
    for r in out:
        values = groups[r.airline]
        assert r.bookings == len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values and _rank_ok(values, p, v)


def test_top_routes_thresholds(spark, sf):
    out = {(r.origin, r.destination): r.bookings_estimate for r in approx.approx_top_routes(spark, sf).collect()}
    resolved = Build(spark, sf, "test-approx-routes").resolved.filter(F.col("flight_sk").isNotNull())
    exact = {(r.v_origin, r.v_destination): r["count"] for r in
             resolved.groupBy("v_origin", "v_destination").count().collect()}
    n = sum(exact.values())
    for route, c in exact.items():
        if c >= 0.01 * n:
            assert route in out
        if c < 0.005 * n:
            assert route not in out
    for route, est in out.items():
        assert abs(est - exact[route]) <= 0.001 * n


def test_ingest_lag_quantiles_rank_error(spark, sf):
    out = approx.approx_ingest_lag_quantiles(spark, sf).collect()
    accepted = Build(spark, sf, "test-approx-lag").accepted.filter(F.col("booking_date").isNotNull())
    groups = defaultdict(list)
    for r in accepted.select(F.trunc("booking_date", "month").alias("m"),
                             F.datediff(F.to_date("_ingested_at"), F.col("booking_date")).alias("lag")).collect():
        groups[r.m].append(r.lag)
    for r in out:
        values = groups[r.month]
        assert r.bookings == len(values)
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, p, v)


def test_only_hot_keys_are_spread_over_tasks(spark):
    rows = spark.range(4000).selectExpr("if(id < 2000, 'hub', concat('a', id % 400)) as airport_id", "id as passenger_id").repartition(8)
    # a fixed number of tasks, as adaptive execution would join such small ones
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = approx.gathered(rows, "airport_id", "passenger_id").select("airport_id", F.spark_partition_id().alias("task")) \
            .groupBy("airport_id").agg(F.count_distinct("task"))
        found = dict(tuple(r) for r in tasks.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found.pop("hub") > 1 and len(found) == 400 and set(found.values()) == {1}
