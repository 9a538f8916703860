"""Streaming jobs over the landed feeds.

Every job lands the listed files, runs the bronze and silver hops as
``availableNow`` streams with their own checkpoints, and returns a table read
back from storage.  Running aggregates are themselves streaming queries over
the silver table, in complete mode, whose state lives in the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import money_total
from tarmac.operators.asof import is_small
from tarmac.plans.pipeline import FACT_COLUMNS, Build, resolve_keys
from tarmac.plans.sql_text import GOLD, SILVER, _clean_expr, parse_amount_sql, parse_date_sql, title_case_sql
from tarmac.session import path_exists, read_text, write_text
from tarmac.sources.feeds import AIRPORTS, BOOKINGS, DIMENSIONS, FLIGHTS, PASSENGERS, FeedSpec, read_feed, read_manifest, read_table
from tarmac.sources.landing import stream_landed
from tarmac.streaming import hops
from tarmac.streaming.chain import SILVER_LINEAGE, Chain
from tarmac.streaming.lateness import count_days, day_counts
from tarmac.streaming.ledger import Ledger, arrivals


SILVER_COLUMNS = SILVER_LINEAGE[:8]
RESTART_INSTANT = dt.datetime(2025, 1, 1)
SCAN_TRIGGERS = (dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1))
LATENESS = 3  # days a booking may arrive after the latest event time seen


# bronze ---------------------------------------------------------------------------
def _bronze(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    chain = Chain(spark, root, f"bronze-{spec.entity}")
    chain.land(spec.entity)
    chain.run_bronze(spec)
    return chain.bronze(spec)


def bronze_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The raw bookings feed appended unchanged to bronze by a file stream."""
    return _bronze(spark, root, BOOKINGS)


def bronze_passengers(spark: SparkSession, root: str) -> DataFrame:
    """The raw passengers feed appended unchanged to bronze by a file stream."""
    return _bronze(spark, root, PASSENGERS)


def bronze_flights(spark: SparkSession, root: str) -> DataFrame:
    """The raw flights feed appended unchanged to bronze by a file stream."""
    return _bronze(spark, root, FLIGHTS)


def bronze_airports(spark: SparkSession, root: str) -> DataFrame:
    """The raw airports feed appended unchanged to bronze by a file stream."""
    return _bronze(spark, root, AIRPORTS)


# incremental file scan ------------------------------------------------------------
def csv_stream_scan(spark: SparkSession, root: str, triggers=SCAN_TRIGGERS) -> DataFrame:
    """Which trigger read each bookings file, when files arrive between triggers.

    Files land in windows bounded by the trigger instants; after each window
    one ``availableNow`` trigger runs on the same checkpoint and logs, per
    file it read, the trigger number and row count.  Empty files are read by a
    trigger like any other; a file that no trigger has read has a null batch.
    """
    chain = Chain(spark, root, "stream-scan")
    spark = chain.spark
    log_root = chain.path("scan_log")
    checkpoint = chain.path("_checkpoints", "scan")
    bounds = [None, *triggers, None]
    for number in range(len(bounds) - 1):
        chain.land("bookings", bounds[number], bounds[number + 1])
        stream = stream_landed(spark, chain.landing, BOOKINGS, placeholders=True)

        def record(batch: DataFrame, batch_id: int, number=number) -> None:
            counts = batch.groupBy(F.col("_source_file").alias("file_name")).agg(F.count_if(~F.col("placeholder")).alias("rows"))
            counts.withColumn("batch", F.lit(number)).write.mode("overwrite").parquet(
                f"{log_root}/batch_id={batch_id}")

        hops.run_available(stream.writeStream.foreachBatch(record), checkpoint)
    seen = hops.read_batches(spark, log_root, "file_name string, rows bigint, batch int").select(
        "file_name", "rows", "batch")
    files = read_manifest(spark, root).filter(F.col("entity") == "bookings").select("file_name")
    return files.join(seen, "file_name", "left").select(
        "file_name", "batch", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


# silver -----------------------------------------------------------------------------
def silver_bookings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Silver bookings from the streaming chain (quarantine written beside it)."""
    chain = Chain(spark, root, "silver-stream")
    chain.land("bookings")
    chain.refresh("bookings")
    return chain.silver_bookings().select(*SILVER_COLUMNS)


def refresh_entity_restart(spark: SparkSession, root: str, stop_at=RESTART_INSTANT) -> DataFrame:
    """Bronze and silver hops run three times: before a stop, after a restart, and with nothing new.

    The restart builds new stream objects on the same checkpoints.  The
    third run must add no row to bronze, silver or quarantine; a change is
    reported as an error.
    """
    first = Chain(spark, root, "refresh-restart")
    first.land("bookings", before=stop_at)
    first.refresh("bookings")
    resumed = Chain(spark, root, work=first.work)  # a new process resuming on the same folders
    resumed.land("bookings", after=stop_at)
    resumed.refresh("bookings")
    before = _sizes(resumed)
    resumed.refresh("bookings")
    after = _sizes(resumed)
    if before != after:
        raise RuntimeError(f"a rerun without new files changed the tables: {before} -> {after}")
    return resumed.silver_bookings().select(*SILVER_COLUMNS)


def _sizes(chain: Chain) -> tuple[int, int, int]:
    return chain.bronze(BOOKINGS).count(), chain.silver_bookings().count(), chain.quarantine().count()


def _silver_dimension(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    chain = Chain(spark, root, f"silver-{spec.entity}")
    chain.land(spec.entity)
    chain.run_bronze(spec)
    chain.run_silver_dimension(spec)
    return chain.silver_dimension(spec)


def silver_airports(spark: SparkSession, root: str) -> DataFrame:
    """Title-cased airports with the key rule enforced, every row kept."""
    return _silver_dimension(spark, root, AIRPORTS)


def silver_flights(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned flights, first row ever seen per flight_id."""
    return _silver_dimension(spark, root, FLIGHTS)


def silver_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned passengers, first row ever seen per passenger_id."""
    return _silver_dimension(spark, root, PASSENGERS)


# running aggregates -------------------------------------------------------------------
def _running(chain: Chain, name: str, aggregated: DataFrame) -> DataFrame:
    """Keep a complete-mode aggregate up to date in a table; return the table."""
    target = chain.path("results", name)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        write_text(batch.sparkSession, f"{target}/_LATEST", str(batch_id))

    hops.run_available(aggregated.writeStream.outputMode("complete").foreachBatch(replace),
                       chain.path("_checkpoints", name))
    latest = read_text(chain.spark, f"{target}/_LATEST")
    return chain.spark.read.parquet(f"{target}/batch_id={latest.strip()}")


def stream_daily_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Running daily bookings and revenue of accepted bookings, from the silver stream."""
    chain = Chain(spark, root, "stream-daily")
    chain.land("bookings")
    chain.refresh("bookings")
    agg = chain.silver_bookings_stream().groupBy("booking_date").agg(
        F.count(F.lit(1)).alias("bookings"), money_total("amount").cast("decimal(20,2)").alias("revenue"))
    return _running(chain, "daily_bookings", agg)


def stream_revenue_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Running revenue per airport id of accepted bookings, from the silver stream."""
    chain = Chain(spark, root, "stream-airport")
    chain.land("bookings")
    chain.refresh("bookings")
    agg = chain.silver_bookings_stream().groupBy("airport_id").agg(
        F.count(F.lit(1)).alias("bookings"), money_total("amount").cast("decimal(20,2)").alias("revenue"),
        F.max("_ingested_at").alias("last_ingested_at"))
    return _running(chain, "revenue_by_airport", agg)


def stream_fact_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted bookings resolved against fixed dimensions as they stream in, appended to a fact.

    The dimensions are built once from all extract runs and held static; the
    stream-static as-of join broadcasts a dimension only after its size is
    checked, otherwise it is a shuffle join per micro-batch.
    """
    chain = Chain(spark, root, "stream-fact")
    chain.land("bookings")
    chain.refresh("bookings")
    build = Build(chain.spark, root, work=chain.path("gold"))
    dims = {spec.entity: build.dimension(spec) for spec in DIMENSIONS}
    small = {name: is_small(d) for name, d in dims.items()}
    stream = chain.silver_bookings_stream().select("booking_id", "passenger_id", "flight_id", "airport_id", "amount",
                                          "booking_date")
    resolved = resolve_keys(stream, dims, small=small, split_hot=False).select(*FACT_COLUMNS)
    target = chain.path("gold", "fact_stream")
    hops.run_available(resolved.writeStream.format("parquet").outputMode("append"),
                       chain.path("_checkpoints", "fact_stream"), target)
    return chain.spark.read.parquet(target)


# per-file quality and lateness -------------------------------------------------------------
def stream_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per landed bookings file: rows, blank lines, repeats, accepted and quarantined rows."""
    chain = Chain(spark, root, "file-quality")
    chain.land("bookings")
    chain.refresh("bookings")
    bronze = chain.bronze(BOOKINGS)
    blank = F.lit(True)
    for c in BOOKINGS.columns:
        blank = blank & F.col(c).isNull()
    per_file = bronze.groupBy(F.col("_source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(blank).alias("blank"))
    accepted = chain.silver_bookings().groupBy(F.col("_source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("accepted"))
    quarantined = chain.quarantine().groupBy(F.col("_source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("quarantined"))
    files = read_manifest(chain.spark, root).filter(F.col("entity") == "bookings").select("file_name")
    out = files.join(per_file, "file_name", "left").join(accepted, "file_name", "left") \
        .join(quarantined, "file_name", "left").na.fill(0, ["rows", "blank", "accepted", "quarantined"])
    return out.select(
        "file_name", F.col("rows").cast("bigint"), F.col("blank").cast("bigint"),
        (F.col("rows") - F.col("blank") - F.col("accepted") - F.col("quarantined")).cast("bigint").alias("repeats"),
        F.col("accepted").cast("bigint"), F.col("quarantined").cast("bigint"))


def stream_late_rows_watermark(spark: SparkSession, root: str, lateness_days: int = LATENESS, triggers=SCAN_TRIGGERS) -> DataFrame:
    """Bookings per day on a stream that drops rows dated too long before the latest date seen, and how many it drops.

    Files land in windows bounded by the trigger instants; each window is taken
    through bronze and silver and then counted, on what the last one left.
    """
    chain, bounds = Chain(spark, root, "late-rows"), [None, *triggers, None]
    table = chain.path("results", "days")
    for after, before in zip(bounds, bounds[1:]):
        chain.land("bookings", after, before)
        chain.refresh("bookings")
        if path_exists(chain.spark, chain.path("silver", "bookings")):  # nothing may have landed yet
            count_days(chain.silver_bookings_stream(), table, chain.path("_checkpoints", "days"), lateness_days)
    return day_counts(chain.spark, table)


def booking_ledger(spark: SparkSession, root: str, triggers=SCAN_TRIGGERS) -> DataFrame:
    """Every booking and every later change as ledger entries, by whose sum each month's revenue can be traced.

    Rows land in windows bounded by the trigger instants; after each window a
    new stream goes on from where the last one stopped.
    """
    chain, bounds = Chain(spark, root, "ledger"), [None, *triggers, None]
    rows = arrivals(read_feed(chain.spark, root, BOOKINGS), read_table(chain.spark, root, "booking_change_rows"))
    for number, (after, before) in enumerate(zip(bounds, bounds[1:])):
        window = rows if after is None else rows.where(F.col("arrived_at") >= F.lit(after).cast("timestamp"))
        window = window if before is None else window.where(F.col("arrived_at") < F.lit(before).cast("timestamp"))
        ledger = Ledger(chain.spark, chain.path("ledger"))
        ledger.land(window, f"window={number}")
        ledger.run()
    return ledger.read()


# Reference SQL (DuckDB over the raw tables) stating what each job returns.
BRONZE_BOOKINGS_SQL = "SELECT * FROM booking_rows"
BRONZE_PASSENGERS_SQL = "SELECT * FROM passenger_rows"
BRONZE_FLIGHTS_SQL = "SELECT * FROM flight_rows"
BRONZE_AIRPORTS_SQL = "SELECT * FROM airport_rows"

CSV_STREAM_SCAN_SQL = """
SELECT m.file_name,
       CAST(CASE WHEN m.landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 0
                 WHEN m.landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1
                 WHEN m.landed_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 2 ELSE 3 END AS INTEGER) AS batch,
       COALESCE(c.rows, 0) AS rows
FROM landed_files m LEFT JOIN (SELECT _source_file, count(*) AS rows FROM booking_rows GROUP BY ALL) c
  ON c._source_file = m.file_name
WHERE m.entity = 'bookings'"""

SILVER_AIRPORTS_SQL = f"""
SELECT airport_id, {title_case_sql('airport_name')} AS airport_name, {title_case_sql('city')} AS city,
       {title_case_sql('country')} AS country, _rescued_data
FROM airport_rows"""


def _first_row_sql(spec: FeedSpec) -> str:
    cols = ", ".join(_clean_expr(spec, c) for c in spec.columns)
    return f"""
SELECT {cols}, _rescued_data FROM (
  SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY _ingested_at, _source_file, _line) AS rn
  FROM {spec.table}) WHERE rn = 1"""


SILVER_FLIGHTS_SQL = _first_row_sql(FLIGHTS)
SILVER_PASSENGERS_SQL = _first_row_sql(PASSENGERS)

STREAM_DAILY_BOOKINGS_SQL = SILVER + """
SELECT booking_date, count(*) AS bookings, CAST(sum(CAST(amount AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue
FROM silver GROUP BY booking_date"""

STREAM_REVENUE_BY_AIRPORT_SQL = SILVER + """
SELECT airport_id, count(*) AS bookings, CAST(sum(CAST(amount AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue,
       max(_ingested_at) AS last_ingested_at
FROM silver GROUP BY airport_id"""

STREAM_FACT_BOOKINGS_SQL = GOLD + "\nSELECT * FROM fact"

STREAM_FILE_QUALITY_SQL = SILVER + """,
blank AS (
  SELECT _source_file, count(*) AS n FROM booking_rows
  WHERE booking_id IS NULL AND passenger_id IS NULL AND flight_id IS NULL AND airport_id IS NULL
    AND amount IS NULL AND booking_date IS NULL GROUP BY ALL),
per_file AS (SELECT _source_file, count(*) AS n FROM booking_rows GROUP BY ALL),
acc AS (SELECT _source_file, count(*) AS n FROM silver GROUP BY ALL),
quar AS (SELECT _source_file, count(*) AS n FROM survivors
         WHERE NOT (booking_id IS NOT NULL AND passenger_id IS NOT NULL AND airport_id IS NOT NULL
                    AND flight_id IS NOT NULL AND COALESCE(amount > 0, false)) GROUP BY ALL)
SELECT m.file_name, COALESCE(r.n, 0) AS rows, COALESCE(b.n, 0) AS blank,
       COALESCE(r.n, 0) - COALESCE(b.n, 0) - COALESCE(a.n, 0) - COALESCE(q.n, 0) AS repeats,
       COALESCE(a.n, 0) AS accepted, COALESCE(q.n, 0) AS quarantined
FROM landed_files m
LEFT JOIN per_file r ON r._source_file = m.file_name LEFT JOIN blank b ON b._source_file = m.file_name
LEFT JOIN acc a ON a._source_file = m.file_name LEFT JOIN quar q ON q._source_file = m.file_name
WHERE m.entity = 'bookings'"""

STREAM_LATE_ROWS_WATERMARK_SQL = SILVER + """,
files AS (
  SELECT m.file_name, m.landed_at, f.latest
  FROM landed_files m LEFT JOIN (SELECT _source_file, max(booking_date) AS latest FROM silver GROUP BY ALL) f
    ON f._source_file = m.file_name
  WHERE m.entity = 'bookings'),
marks AS (
  SELECT file_name, max(latest) OVER (ORDER BY landed_at, file_name
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 DAY AS watermark
  FROM files)
SELECT s.booking_date,
       count(*) FILTER (WHERE NOT COALESCE(s.booking_date < m.watermark, false)) AS bookings,
       count(*) FILTER (WHERE COALESCE(s.booking_date < m.watermark, false)) AS dropped
FROM silver s JOIN marks m ON m.file_name = s._source_file
WHERE s.booking_date IS NOT NULL GROUP BY s.booking_date"""

# A booking's standings in order of arrival; where one differs from the last, it posts its entries.
BOOKING_LEDGER_SQL = SILVER + f""",
changes AS (
  SELECT booking_id, passenger_id, flight_id, airport_id, {parse_amount_sql('amount')} AS amount,
         {parse_date_sql('booking_date')} AS booking_date, _ingested_at, _source_file, _line
  FROM booking_change_rows),
standings AS (
  SELECT booking_id, 1 AS kind, amount, booking_date, _ingested_at, _source_file, _line FROM changes
  WHERE booking_id IS NOT NULL AND passenger_id IS NOT NULL AND airport_id IS NOT NULL
    AND flight_id IS NOT NULL AND COALESCE(amount > 0, false)
  UNION ALL
  SELECT booking_id, 0, amount, booking_date, _ingested_at, _source_file, _line FROM silver s
  WHERE NOT EXISTS (
    SELECT 1 FROM changes c WHERE c.booking_id = s.booking_id AND c._ingested_at < s._ingested_at AND c.passenger_id IS NOT NULL
      AND c.airport_id IS NOT NULL AND c.flight_id IS NOT NULL AND COALESCE(c.amount > 0, false))),
valued AS (
  SELECT booking_id, kind, _ingested_at AS arrived, _source_file AS file, _line AS line, CAST(amount AS DECIMAL(10,2)) AS amount,
         CAST(date_trunc('month', booking_date) AS DATE) AS month FROM standings),
steps AS (
  SELECT *, lag(month) OVER w AS old_month, lag(amount) OVER w AS old_amount, lag(kind) OVER w IS NULL AS opens
  FROM valued WINDOW w AS (PARTITION BY booking_id ORDER BY arrived, kind, file, line)),
posted AS (
  SELECT booking_id, arrived, kind, file, line, 0 AS part, old_month AS month, CAST(-old_amount AS DECIMAL(10,2)) AS amount
  FROM steps WHERE NOT opens AND (old_month IS DISTINCT FROM month OR old_amount <> amount)
  UNION ALL
  SELECT booking_id, arrived, kind, file, line, 1, month, amount
  FROM steps WHERE opens OR old_month IS DISTINCT FROM month OR old_amount <> amount)
SELECT booking_id, CAST(row_number() OVER (PARTITION BY booking_id ORDER BY arrived, kind, file, line, part) AS INTEGER) AS entry_no,
       arrived AS posted_at, month AS booking_month, amount
FROM posted"""
