"""What passengers do after their first booking: whether they come back, and where they fly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import money_total
from tarmac.operators.sizing import broadcast_if_small
from tarmac.plans.pipeline import Build
from tarmac.plans.sql_text import GOLD, SILVER
from tarmac.sources.feeds import FLIGHTS
from tarmac.sources.tables import materialize

REVENUE = "decimal(20,2)"


def passenger_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many passengers who first booked in a month book again in each later month, and what they spend.

    Bookings are summed up per passenger and month first, so what a passenger's
    cohort is found from is at most a row a month.  Months in which nobody of a
    cohort books have a row too, up to the latest month with any booking.
    """
    build = Build(spark, root, "cohorts")
    dated = build.silver_bookings.filter(F.col("booking_date").isNotNull())
    months = dated.groupBy("passenger_id", F.trunc("booking_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), money_total("amount").alias("revenue"))
    joined = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("passenger_id")))
    active = materialize(joined.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("passengers"), F.sum("bookings").alias("bookings"),
        F.sum("revenue").cast(REVENUE).alias("revenue")), build.path("active"))
    last = F.lit(active.agg(F.max("month")).first()[0]).cast("date")
    cohorts = active.filter("month = cohort_month").select(
        "cohort_month", F.col("passengers").alias("cohort_size"),
        F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    return cohorts.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", since.alias("months_since"), "cohort_size",
        *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("passengers", "bigint"), ("bookings", "bigint"), ("revenue", REVENUE))])


def destination_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of destinations that the same passengers book, with how much more often than by chance.

    Passengers with the same destinations are counted together before their
    pairs are formed, so frequent combinations are spelled out once, whoever
    booked them and however often.
    """
    build = Build(spark, root, "affinity")
    booked = build.resolve(FLIGHTS).filter(F.col("flight_sk").isNotNull() & F.col("v_destination").isNotNull())
    trips = booked.groupBy("passenger_id").agg(F.array_sort(F.collect_set("v_destination")).alias("places"))
    sets = materialize(trips.groupBy("places").agg(F.count(F.lit(1)).alias("n")), build.path("destination_sets"))
    everyone = F.lit(sets.agg(F.sum("n")).first()[0]).cast("double")
    each = materialize(sets.select(F.explode("places").alias("place"), "n").groupBy("place").agg(F.sum("n").alias("n")),
                       build.path("destinations"))
    first = sets.select("places", "n", F.posexplode("places").alias("i", "destination_a"))
    pairs = first.select("destination_a", "n", F.explode(F.slice("places", F.col("i") + 2, F.size("places"))).alias("destination_b"))
    counted = pairs.groupBy("destination_a", "destination_b").agg(F.sum("n").alias("passengers"))
    for end in ("a", "b"):
        side = each.select(F.col("place").alias(f"destination_{end}"), F.col("n").cast("double").alias(end))
        counted = counted.join(broadcast_if_small(side), f"destination_{end}")
    lift = F.col("passengers") * everyone / (F.col("a") * F.col("b"))
    return counted.select("destination_a", "destination_b", "passengers", lift.alias("lift"))


# Reference SQL (DuckDB over the raw tables) stating what each job returns.
PASSENGER_RETENTION_COHORTS_SQL = SILVER + """,
dated AS (SELECT *, CAST(date_trunc('month', booking_date) AS DATE) AS month FROM silver WHERE booking_date IS NOT NULL),
firsts AS (SELECT passenger_id, min(month) AS cohort_month FROM dated GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL),
grid AS (
  SELECT cohort_month, cohort_size, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM dated), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sizes)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since, g.cohort_size,
       count(DISTINCT d.passenger_id) AS passengers, count(d.passenger_id) AS bookings,
       CAST(COALESCE(sum(CAST(d.amount AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS revenue
FROM grid g LEFT JOIN (SELECT * FROM dated JOIN firsts USING (passenger_id)) d ON d.cohort_month = g.cohort_month AND d.month = g.month
GROUP BY ALL"""

DESTINATION_AFFINITY_SQL = GOLD + """,
trips AS (
  SELECT DISTINCT s.passenger_id, d.destination
  FROM fact f JOIN silver s USING (booking_id) JOIN flights_dim d USING (flight_sk) WHERE d.destination IS NOT NULL),
each_place AS (SELECT destination, count(*) AS n FROM trips GROUP BY ALL)
SELECT a.destination AS destination_a, b.destination AS destination_b, count(*) AS passengers,
       count(*) * (SELECT count(DISTINCT passenger_id) FROM trips)
         / (any_value(x.n) * CAST(any_value(y.n) AS DOUBLE)) AS lift
FROM trips a JOIN trips b ON a.passenger_id = b.passenger_id AND a.destination < b.destination
JOIN each_place x ON x.destination = a.destination JOIN each_place y ON y.destination = b.destination
GROUP BY ALL"""
