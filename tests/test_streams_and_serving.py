"""Streaming hops against their batch forms, restarts, and the serving contract.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tarmac.plans import quality
from tarmac.plans.pipeline import Build
from tarmac.session import path_exists
from tarmac.sources.feeds import AIRPORTS, BOOKINGS, PASSENGERS, read_feed
from tarmac.sources.landing import landed_rows, read_landed
from tarmac.sources.schema import pin_schema, stored_schemas
from tarmac.streaming.lateness import count_days, day_counts, open_days
from tarmac.streaming.chain import Chain
from tarmac.streaming.hops import align_to_schema, batch_writer
from tarmac.streaming.jobs import SILVER_COLUMNS

SPLIT = dt.datetime(2025, 1, 1)


def test_bronze_round_trip_and_restart(spark, sf):
    chain = Chain(spark, sf, "test-chain")
    chain.land("bookings", before=SPLIT)
    chain.refresh("bookings")
    resumed = Chain(spark, sf, work=chain.work)
    resumed.land("bookings", after=SPLIT)
    resumed.refresh("bookings")
    sizes = (resumed.bronze(BOOKINGS).count(), resumed.silver_bookings().count(), resumed.quarantine().count())
    resumed.refresh("bookings")  # nothing new
    assert sizes == (resumed.bronze(BOOKINGS).count(), resumed.silver_bookings().count(),
                     resumed.quarantine().count())
    raw = read_feed(spark, sf, BOOKINGS)
    bronze = resumed.bronze(BOOKINGS)
    assert bronze.exceptAll(raw).count() == 0 and raw.exceptAll(bronze).count() == 0
    batch = Build(spark, sf, "test-batch")
    cols = list(SILVER_COLUMNS[:7])
    streamed = resumed.silver_bookings().select(*cols)
    expected = batch.silver_bookings.select(*cols)
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0
    qcols = ["booking_id", "_source_file", "_line", "failed_rules"]
    assert resumed.quarantine().select(*qcols).exceptAll(batch.quarantine.select(*qcols)).count() == 0


def test_first_wins_across_batches_keeps_the_first_version(spark, sf):
    chain = Chain(spark, sf, "test-first-wins")
    chain.land("passengers")
    chain.refresh("passengers")
    silver = chain.silver_dimension(PASSENGERS)
    first_rows = Build(spark, sf, "test-first").feed(PASSENGERS)
    # each key keeps its earliest raw row in arrival order, title-cased
    from tarmac.operators.dedup import keep_first
    from tarmac.plans.silver import clean_dimension
    expected = clean_dimension(keep_first(first_rows, ["passenger_id"], ["_ingested_at", "_source_file", "_line"]),
                               PASSENGERS).select(*silver.columns)
    assert silver.exceptAll(expected).count() == 0 and expected.exceptAll(silver).count() == 0


def test_drifted_header_is_rescued_by_name(spark, sf):
    chain = Chain(spark, sf, "test-drift")
    chain.land("passengers")
    chain.run_bronze(PASSENGERS)
    bronze = chain.bronze(PASSENGERS)
    raw = read_feed(spark, sf, PASSENGERS)
    assert raw.filter(F.col("_rescued_data").isNotNull()).count() > 0
    assert bronze.exceptAll(raw).count() == 0 and raw.exceptAll(bronze).count() == 0


def test_new_checkpoints_use_rocksdb(spark):
    from tarmac.streaming.chain import (DEFAULT_STATE_PROVIDER, ROCKSDB_STATE_PROVIDER, STATE_PROVIDER_CONF,
                                        use_rocksdb_state)
    before = spark.conf.get(STATE_PROVIDER_CONF, DEFAULT_STATE_PROVIDER)
    try:
        for chosen, used in ((DEFAULT_STATE_PROVIDER, ROCKSDB_STATE_PROVIDER), ("own.Provider", "own.Provider")):
            spark.conf.set(STATE_PROVIDER_CONF, chosen)
            use_rocksdb_state(spark)
            assert spark.conf.get(STATE_PROVIDER_CONF) == used
    finally:
        spark.conf.set(STATE_PROVIDER_CONF, before)


def test_repeated_landing_adds_nothing(spark, sf):
    chain = Chain(spark, sf, "test-landing")
    for _ in range(2):
        chain.land("airports")
    assert read_landed(spark, chain.landing, AIRPORTS).count() == spark.read.parquet(f"{sf}/airport_rows.parquet").count()


def test_other_errors_than_broken_rules_are_raised(spark, sf, monkeypatch):
    def full_disk(*_):
        raise OSError("no space left")  # made up for this test
    monkeypatch.setattr(quality, "write_silver_strict", full_disk)
    with pytest.raises(OSError):
        quality.silver_bookings(spark, sf)


def test_empty_files_are_landed_and_read_once(spark, sf, tmp_path):
    listed = spark.read.parquet(f"{sf}/landed_files.parquet")
    empty = listed.where("entity = 'airports'").agg(F.min("file_name")).first()[0]
    listed.write.parquet(f"{tmp_path}/landed_files.parquet")
    spark.read.parquet(f"{sf}/airport_rows.parquet").where(F.col("_source_file") != empty).write.parquet(
        f"{tmp_path}/airport_rows.parquet")
    chain = Chain(spark, str(tmp_path), "test-empty")
    for _ in range(2):
        chain.land("airports")
    landed = read_landed(spark, chain.landing, AIRPORTS, placeholders=True).where("placeholder")
    files = [r.file_name for r in listed.where("entity = 'airports'").collect()]
    assert sorted((r._source_file, r.fields) for r in landed.collect()) == sorted((name, None) for name in files)
    assert read_landed(spark, chain.landing, AIRPORTS).where(F.col("_source_file") == empty).isEmpty()


def test_many_small_files_are_stored_together(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    names = [f"airports/{i}.csv" for i in range(60)]
    spark.createDataFrame([(n, "airports", at, "airport_id") for n in names],
                          "file_name string, entity string, landed_at timestamp, header string").write.parquet(f"{tmp_path}/landed_files.parquet")
    spark.createDataFrame([(f"A{i}", "x", "y", "z", None, n, 2, at) for i, n in enumerate(names)], """airport_id string, airport_name string,
        city string, country string, _rescued_data string, _source_file string, _line int, _ingested_at timestamp""").write.parquet(f"{tmp_path}/airport_rows.parquet")
    chain = Chain(spark, str(tmp_path), "test-small-files", work=f"{tmp_path}/work")
    chain.land("airports")
    assert len(list(tmp_path.glob("work/landing/airports/**/*.parquet"))) < len(names) / 2
    landed = read_landed(spark, chain.landing, AIRPORTS)
    assert sorted(r[0] for r in landed.select("file").collect()) == sorted(names)


def test_rescued_text_reaches_bronze_unchanged(spark, sf):
    texts = ['{"a":1}', '{"a":null}', '{"a":"1","a":"2"}', '{"a":', None]  # made up, some deliberately malformed
    one = read_feed(spark, sf, AIRPORTS).limit(1).drop("_rescued_data")
    rows = one.crossJoin(spark.createDataFrame([(t,) for t in texts], "_rescued_data string"))
    landed = landed_rows(rows, spark.read.parquet(f"{sf}/landed_files.parquet"), AIRPORTS)
    bronze = align_to_schema(landed, AIRPORTS, AIRPORTS.columns).collect()
    assert {r._rescued_data for r in bronze} == set(texts)
    assert len({tuple(r[c] for c in AIRPORTS.columns) for r in bronze}) == 1 and bronze[0][AIRPORTS.key]


def test_replayed_batch_keeps_its_files(spark, tmp_path):
    write = batch_writer({"rows": lambda b: b}, {"rows": str(tmp_path)}, prepare=lambda b: b)
    write(spark.range(3), 0)
    before = sorted(p.name for p in (tmp_path / "batch_id=0").iterdir())
    write(spark.range(3), 0)
    assert sorted(p.name for p in (tmp_path / "batch_id=0").iterdir()) == before


def test_a_pinned_schema_outlives_its_first_file(spark, sf, tmp_path):
    location = f"{tmp_path}/schemas"
    first = pin_schema(spark, sf, "airports", location)
    listed = spark.read.parquet(f"{sf}/landed_files.parquet")
    listed.withColumn("header", F.lit("other,names")).write.parquet(f"{tmp_path}/landed_files.parquet")
    assert pin_schema(spark, str(tmp_path), "airports", location) == first
    stored = stored_schemas(spark, location).orderBy("position").collect()
    assert [(r.entity, r.column_name) for r in stored] == [("airports", name) for name in first.names]


def test_finished_days_leave_the_state(spark, tmp_path):
    """Made-up bookings, one file a day: each file brings today's, one within the bound, and one too late."""
    source, table, checkpoint = str(tmp_path / "silver"), str(tmp_path / "days"), str(tmp_path / "checkpoint")
    schema = "booking_date date, _source_file string, _ingested_at timestamp"
    first = dt.date(2024, 1, 1)
    for batch in range(5):  # each call is a restart on the same checkpoint
        rows = []
        for day in range(batch * 4, batch * 4 + 4):
            landed = dt.datetime(2024, 1, 1, 6) + dt.timedelta(days=day)
            rows += [(first + dt.timedelta(days=day - late), f"f{day:03}", landed) for late in (0, 4, 5)] + [(None, f"f{day:03}", landed)]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        count_days(spark.readStream.schema(schema).parquet(source), table, checkpoint, lateness_days=3)
        state = open_days(spark, table, batch).collect()
        assert 0 < len(state) <= 4 and min(r.booking_date for r in state) >= first + dt.timedelta(days=batch * 4)
    found = {r.booking_date: (r.bookings, r.dropped) for r in day_counts(spark, table).collect()}
    # the mark behind file n is day n - 1 - 3, which a row dated n - 4 just meets
    assert found[first + dt.timedelta(days=10)] == (2, 1) and found[first + dt.timedelta(days=19)] == (1, 0)
    assert sum(b for b, _ in found.values()) == 41 and sum(d for _, d in found.values()) == 19


def test_only_first_seen_keys_are_written(spark, tmp_path):
    write = batch_writer({"rows": lambda b: b}, {"rows": str(tmp_path)}, lambda b: b, ("id", "file", "line"))
    for number, rows in enumerate([[("a", "f", 1), (None, "f", 2)], [("a", "g", 1), ("b", "g", 2), (None, "f", 2), (None, "g", 3)], [("b", "h", 1)]]):
        for _ in range(2):  # a replayed batch isn't compared with itself
            write(spark.createDataFrame(rows, "id string, file string, line int"), number)
    written = spark.read.parquet(str(tmp_path)).select("id", "file", "line", "batch_id").collect()
    assert set(map(tuple, written)) == {("a", "f", 1, 0), (None, "f", 2, 0), ("b", "g", 2, 1), (None, "g", 3, 1)} and len(written) == 4


def test_silver_bookings_hold_no_second_copy_in_state(spark, sf):
    chain = Chain(spark, sf, "test-stateless")
    chain.land("bookings", before=SPLIT)
    chain.refresh("bookings")
    assert chain.silver_bookings().count() and chain.quarantine().count()
    assert not path_exists(spark, chain.path("_checkpoints", "silver_bookings", "state"))
