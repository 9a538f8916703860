"""Silver-layer jobs and data-quality reports over the raw booking feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.rules import BROKEN_RULE
from tarmac.functions import BOOKING_RULES, fail_fast, rule_counts, title_case
from tarmac.operators.dedup import keep_last
from tarmac.plans import silver
from tarmac.plans.pipeline import Build
from tarmac.plans.sql_text import SILVER, title_case_sql
from tarmac.session import new_run_dir, prepare
from tarmac.sources.feeds import ARRIVAL_ORDER, BOOKINGS, DIMENSIONS, read_feed
from tarmac.sources.tables import empty_table, write_table

log = logging.getLogger(__name__)


def quarantine_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine side output: failing survivors with their broken rule names."""
    build = Build(spark, root, "quarantine")
    build.survivors  # read by both tables
    build.silver_bookings
    return build.quarantine


def silver_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Silver bookings under fail-fast rules: any failing survivor aborts the update.

    The silver table exists (empty) before the update; the rule check runs in
    the write's own tasks, so a failure commits nothing and the table stays as
    it was.  A broken rule is logged and the table returned; any other error is
    raised.
    """
    spark = prepare(spark)
    work = new_run_dir(spark, "silver-bookings-strict")
    target = f"{work}/silver_bookings"
    survivors = silver.survivors_typed(read_feed(spark, root, BOOKINGS))
    rows = survivors.select(*silver.SILVER_BOOKING_COLUMNS, F.current_timestamp().alias("last_updated"))
    schema: StructType = rows.schema
    empty_table(spark, schema, target)
    try:
        write_silver_strict(rows, target)
    except Exception as err:
        if BROKEN_RULE not in str(err):
            raise
        log.warning("silver_bookings update failed: %s", str(err).splitlines()[0][:500])
    return spark.read.schema(schema).parquet(target)


def write_silver_strict(rows: DataFrame, target: str) -> None:
    """Append ``rows`` to ``target`` only if every row passes the booking rules."""
    write_table(fail_fast(rows, BOOKING_RULES, "silver_bookings"), target, mode="append")


def booking_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Per rule, how many survivors of steps 1-3 break it (null counts as broken)."""
    spark = prepare(spark)
    survivors = silver.survivors_typed(read_feed(spark, root, BOOKINGS))
    return rule_counts(survivors, BOOKING_RULES)


def dedup_latest_booking(spark: SparkSession, root: str) -> DataFrame:
    """Latest raw row of every non-null booking_id, with how many rows the id had."""
    spark = prepare(spark)
    rows = read_feed(spark, root, BOOKINGS).filter(F.col("booking_id").isNotNull())
    counted = rows.withColumn("copies", F.count(F.lit(1)).over(_by_id()))
    return keep_last(counted, ["booking_id"], list(ARRIVAL_ORDER))


def _by_id():
    from pyspark.sql import Window
    return Window.partitionBy("booking_id")


def booking_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Bookings re-sent with different content: variants and first/last amounts.

    One aggregation per id: distinct contents are counted from a hash of the
    five raw fields (null-safe through ``to_json`` of a struct), and first and
    last rows come from ``min_by``/``max_by`` on the arrival order.
    """
    spark = prepare(spark)
    rows = read_feed(spark, root, BOOKINGS).filter(F.col("booking_id").isNotNull())
    content = F.to_json(F.struct(
        F.col("passenger_id"), F.col("flight_id"), F.col("airport_id"), F.col("amount"), F.col("booking_date"),
    ), {"ignoreNullFields": "false"})
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    per_id = rows.groupBy("booking_id").agg(
        F.count_distinct(content).alias("variants"),
        F.min_by(F.struct(F.col("amount"), F.col("_ingested_at")), arrival).alias("first"),
        F.max_by(F.struct(F.col("amount"), F.col("_ingested_at")), arrival).alias("last"),
    )
    return per_id.filter(F.col("variants") > 1).select(
        "booking_id", "variants",
        F.col("first.amount").alias("first_amount"), F.col("last.amount").alias("last_amount"),
        F.col("first._ingested_at").alias("first_ingested_at"), F.col("last._ingested_at").alias("last_ingested_at"),
    )


def title_case_map(spark: SparkSession, root: str) -> DataFrame:
    """Raw dimension text that title-casing rewrites, with the clean form and row counts."""
    spark = prepare(spark)
    parts = []
    for spec in DIMENSIONS:
        rows = read_feed(spark, root, spec)
        stacked = rows.select(F.explode(F.array(*[
            F.struct(F.lit(f"{spec.table}.{c}").alias("source_column"), F.col(c).alias("raw_value"))
            for c in spec.title_cased
        ])).alias("v")).select("v.*")
        parts.append(stacked)
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    counted = allv.filter(F.col("raw_value").isNotNull()).groupBy("source_column", "raw_value").count()
    return counted.select(
        "source_column", "raw_value", title_case("raw_value").alias("clean_value"), F.col("count").alias("rows"),
    ).filter(F.col("clean_value") != F.col("raw_value"))


def orphan_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted bookings whose passenger, flight or airport id appears in no feed row.

    Each check is a left join against the distinct ids of one feed (exact
    text).  The distinct ids are aggregated map-side first; adaptive execution
    broadcasts a side only once its measured size is small (the airport ids).
    """
    build = Build(spark, root, "orphans")
    spark = build.spark
    out = build.silver_bookings.select("booking_id", "passenger_id", "flight_id", "airport_id")
    for spec, flag in ((DIMENSIONS[0], "unknown_passenger"), (DIMENSIONS[1], "unknown_flight"),
                       (DIMENSIONS[2], "unknown_airport")):
        known = read_feed(spark, root, spec).select(F.col(spec.key).alias("__id")).distinct() \
            .withColumn("__known", F.lit(True))
        out = out.join(known, out[spec.key] == known["__id"], "left") \
            .withColumn(flag, F.col("__known").isNull()).drop("__id", "__known")
    return out.filter(F.col("unknown_passenger") | F.col("unknown_flight") | F.col("unknown_airport")) \
        .select("booking_id", "unknown_passenger", "unknown_flight", "unknown_airport")


# Reference SQL (DuckDB over the raw tables) stating what each job returns.
QUARANTINE_BOOKINGS_SQL = SILVER + """
SELECT booking_id, passenger_id, flight_id, airport_id, amount, booking_date, _source_file, _line, failed_rules
FROM (SELECT *, list_filter([
        CASE WHEN booking_id IS NULL THEN 'rule1' END, CASE WHEN passenger_id IS NULL THEN 'rule2' END,
        CASE WHEN airport_id IS NULL THEN 'rule3' END, CASE WHEN flight_id IS NULL THEN 'rule4' END,
        CASE WHEN NOT COALESCE(amount > 0, false) THEN 'rule5' END], lambda r: r IS NOT NULL) AS failed_rules
      FROM survivors)
WHERE len(failed_rules) > 0"""

BOOKING_RULE_REPORT_SQL = SILVER + """
SELECT rule, predicate, failing_rows FROM (
  SELECT 'rule1' AS rule, 'booking_id is not null' AS predicate, count(*) FILTER (WHERE booking_id IS NULL) AS failing_rows FROM survivors
  UNION ALL SELECT 'rule2', 'passenger_id is not null', count(*) FILTER (WHERE passenger_id IS NULL) FROM survivors
  UNION ALL SELECT 'rule3', 'airport_id is not null', count(*) FILTER (WHERE airport_id IS NULL) FROM survivors
  UNION ALL SELECT 'rule4', 'flight_id is not null', count(*) FILTER (WHERE flight_id IS NULL) FROM survivors
  UNION ALL SELECT 'rule5', 'amount > 0', count(*) FILTER (WHERE NOT COALESCE(amount > 0, false)) FROM survivors)"""

DEDUP_LATEST_BOOKING_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY booking_id) AS copies,
         row_number() OVER (PARTITION BY booking_id ORDER BY _ingested_at DESC, _source_file DESC, _line DESC) AS rn
  FROM booking_rows WHERE booking_id IS NOT NULL) WHERE rn = 1"""

BOOKING_CORRECTIONS_SQL = """
SELECT booking_id,
       count(DISTINCT [passenger_id, flight_id, airport_id, amount, booking_date]) AS variants,
       arg_min_null(amount, (_ingested_at, _source_file, _line)) AS first_amount,
       arg_max_null(amount, (_ingested_at, _source_file, _line)) AS last_amount,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM booking_rows WHERE booking_id IS NOT NULL
GROUP BY booking_id HAVING count(DISTINCT [passenger_id, flight_id, airport_id, amount, booking_date]) > 1"""

TITLE_CASE_MAP_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{spec.table}.{c}' AS source_column, {c} AS raw_value, {title_case_sql(c)} AS clean_value, "
    f"count(*) AS rows FROM {spec.table} WHERE {c} IS NOT NULL GROUP BY {c}"
    for spec in DIMENSIONS for c in spec.title_cased) + ") WHERE clean_value <> raw_value"

ORPHAN_BOOKINGS_SQL = SILVER + """
SELECT booking_id,
       passenger_id NOT IN (SELECT passenger_id FROM passenger_rows WHERE passenger_id IS NOT NULL) AS unknown_passenger,
       flight_id NOT IN (SELECT flight_id FROM flight_rows WHERE flight_id IS NOT NULL) AS unknown_flight,
       airport_id NOT IN (SELECT airport_id FROM airport_rows WHERE airport_id IS NOT NULL) AS unknown_airport
FROM silver
WHERE passenger_id NOT IN (SELECT passenger_id FROM passenger_rows WHERE passenger_id IS NOT NULL)
   OR flight_id NOT IN (SELECT flight_id FROM flight_rows WHERE flight_id IS NOT NULL)
   OR airport_id NOT IN (SELECT airport_id FROM airport_rows WHERE airport_id IS NOT NULL)"""
