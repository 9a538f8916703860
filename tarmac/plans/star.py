"""The gold star schema: booking fact and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.asof import join_as_of
from tarmac.plans.pipeline import Build
from tarmac.plans.sql_text import GOLD, SILVER_CTES, history_ctes, utc_date_sql, with_ctes
from tarmac.sources.feeds import DIMENSIONS, FLIGHTS, PASSENGERS
from tarmac.sources.tables import materialize


def fact_bookings(spark: SparkSession, root: str) -> DataFrame:
    """One row per silver booking with the surrogate keys valid on its date.

    Dimensions are built and written first; the fact is then resolved by
    three independent as-of lookups and written.
    """
    return Build(spark, root, "fact-bookings").fact


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the gold layer in order: snapshots, dimensions, fact.

    Snapshots fold each extract run in time order, persisting after every
    run.  Returns one row per written table with its row count; counts come
    from one aggregation over the union of the written tables.
    """
    build = Build(spark, root, "gold", fold=True)
    written = []
    for spec in DIMENSIONS:
        written.append((f"snapshot_{spec.entity}", build.history(spec)))
    for spec in DIMENSIONS:
        written.append((f"dim_{spec.entity}", build.dimension(spec)))
    written.append(("fact_bookings", build.fact))
    counts = None
    for name, df in written:
        part = df.select(F.lit(name).alias("table_name"))
        counts = part if counts is None else counts.unionByName(part)
    totals = counts.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    names = build.spark.createDataFrame([(n,) for n, _ in written], "table_name string")
    return names.join(totals, "table_name", "left").select(
        "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def fact_backdated_history(spark: SparkSession, root: str) -> DataFrame:
    """The booking fact with first versions valid from 1900 on, so that bookings
    made before a key's first extract resolve too."""
    return Build(spark, root, "fact-backdated", initial_valid_from="1900-01-01 00:00:00").fact


def flight_change_notices(spark: SparkSession, root: str) -> DataFrame:
    """Bookings whose flight is no longer as it was booked, with the columns that differ.

    Each flight version is compared with the flight's open version first, which
    takes one join the size of the dimension; bookings then look up their version.
    """
    build = Build(spark, root, "flight-changes")
    flights, compared = build.dimension(FLIGHTS), ("airline", "origin", "destination", "flight_date")
    now = flights.filter(F.col("valid_to").isNull()).select("flight_id", *[F.col(c).alias(f"now_{c}") for c in compared])
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"now_{c}")), F.lit(c)) for c in compared])
    versions = materialize(flights.join(now, "flight_id").withColumn("changed", changed), build.path("flight_changes"))
    take = {"changed": "changed", "flight_date": "booked_flight_date", "now_flight_date": "current_flight_date"}
    bookings = build.silver_bookings.select("booking_id", "passenger_id", "flight_id", "booking_date")
    found = join_as_of(bookings, versions, "flight_id", "booking_date", take).filter(F.col("changed") != "")
    return found.select("booking_id", "passenger_id", "flight_id", *take.values())


def booking_nationality_at_date(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted booking with the passenger's nationality on the booking date."""
    build = Build(spark, root, "nationality-at-date")
    bookings = build.silver_bookings.select("booking_id", "passenger_id", "booking_date")
    return join_as_of(bookings, build.dimension(PASSENGERS), "passenger_id", "booking_date",
                      {"nationality": "nationality"})


def unresolved_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Why fact rows lack a surrogate key, per dimension and reason.

    Reasons: ``null_date``; ``unknown_key`` (the id is in no version);
    ``before_history`` (dated before the key's first version); ``other``.
    The first-version date per key is a map-side aggregate of the dimension,
    joined to the unresolved rows only.
    """
    build = Build(spark, root, "unresolved-keys")
    joined = materialize(build.resolved, build.path("resolved_bookings"))  # the fact's rows with their business ids
    parts = []
    for spec in DIMENSIONS:
        missing = joined.filter(F.col(spec.sk).isNull()).select("booking_id", "booking_date", spec.key)
        first = build.dimension(spec).groupBy(F.col(spec.key).alias("__k")).agg(
            F.min(F.to_date("valid_from")).alias("__first"))
        reasons = missing.join(first, missing[spec.key] == first["__k"], "left").select(
            F.lit(spec.dimension[:-1]).alias("dimension"),
            F.when(F.col("booking_date").isNull(), "null_date")
            .when(F.col("__k").isNull(), "unknown_key")
            .when(F.col("booking_date") < F.col("__first"), "before_history")
            .otherwise("other").alias("reason"),
        )
        parts.append(reasons)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("dimension", "reason").agg(F.count(F.lit(1)).alias("bookings"))


# Reference SQL (DuckDB over the raw tables) stating what each job returns.
FACT_BOOKINGS_SQL = GOLD + "\nSELECT * FROM fact"

BOOKING_NATIONALITY_AT_DATE_SQL = with_ctes(SILVER_CTES, history_ctes(PASSENGERS)) + f"""
SELECT b.booking_id, b.passenger_id, b.booking_date, p.nationality
FROM silver b LEFT JOIN passengers_dim p ON b.passenger_id = p.passenger_id
  AND b.booking_date >= {utc_date_sql('p.valid_from')}
  AND (p.valid_to IS NULL OR b.booking_date < {utc_date_sql('p.valid_to')})"""

UNRESOLVED_FACT_KEYS_SQL = GOLD + ",\nresolved AS (SELECT s.passenger_id, s.flight_id, s.airport_id, f.* FROM fact f JOIN silver s USING (booking_id))\n" + \
    "SELECT dimension, reason, count(*) AS bookings FROM (" + " UNION ALL ".join(
        f"""SELECT '{s.dimension[:-1]}' AS dimension,
       CASE WHEN r.booking_date IS NULL THEN 'null_date'
            WHEN k.first_day IS NULL THEN 'unknown_key'
            WHEN r.booking_date < k.first_day THEN 'before_history' ELSE 'other' END AS reason
FROM resolved r LEFT JOIN (SELECT {s.key}, min({utc_date_sql('valid_from')}) AS first_day FROM {s.entity}_dim GROUP BY {s.key}) k
  ON r.{s.key} = k.{s.key}
WHERE r.{s.sk} IS NULL""" for s in DIMENSIONS) + ") GROUP BY ALL"

GOLD_BUILD_SQL = GOLD + "\n" + " UNION ALL ".join(
    [f"SELECT 'snapshot_{s.entity}' AS table_name, count(*) AS rows FROM {s.entity}_hist" for s in DIMENSIONS]
    + [f"SELECT 'dim_{s.entity}', count(*) FROM {s.entity}_dim" for s in DIMENSIONS]
    + ["SELECT 'fact_bookings', count(*) FROM fact"])
