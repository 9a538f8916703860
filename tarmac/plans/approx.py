"""Approximate summaries and the demand forecast.

Sketches are Spark's built-in mergeable aggregates: HyperLogLog++ for
distinct counts and the Greenwald-Khanna quantile summary behind
``percentile_approx``.  Both combine map-side, so a hot airport or airline
is summarised in every task and only fixed-size sketches are shuffled.  A
distinct-count sketch takes about 12 kB, so the rows of other airports are brought
together first: no task then holds a sketch of every airport.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.asof import SALTS, hot_keys
from tarmac.plans.pipeline import Build
from tarmac.sources.feeds import AIRPORTS, FLIGHTS, read_feed
from tarmac.sources.tables import materialize

DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10_000  # rank error at most 1 / accuracy
HEAVY_SHARE = 0.01  # a route is a heavy hitter at 1% of resolved bookings
FORECAST_DAYS = 28
HALF_LIFE_WEEKS = 8  # after so many weeks, a day counts half as much for the forecast


def gathered(rows: DataFrame, key: str, member: str) -> DataFrame:
    """``rows`` with those of a key in one task; hot keys are spread over several by ``member``."""
    spread = F.when(F.col(key).isin(hot_keys(rows, key)), F.pmod(F.xxhash64(member), F.lit(SALTS)))
    return rows.repartition(key, spread)


def approx_distinct_passengers_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct passengers per airport id (about 1% standard error)."""
    visits = Build(spark, root, "approx-distinct").silver_bookings.select("airport_id", "passenger_id")
    return gathered(visits, "airport_id", "passenger_id").groupBy("airport_id").agg(
        F.approx_count_distinct("passenger_id", DISTINCT_RSD).cast("bigint").alias("passengers_estimate"))


def approx_amount_quantiles_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile amounts per airline of the matched flight version."""
    resolved = Build(spark, root, "approx-quantiles").resolve(FLIGHTS)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return resolved.groupBy(F.col("v_airline").alias("airline")).agg(
        F.count(F.lit(1)).alias("bookings"), q.alias("q"),
    ).select("airline", "bookings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
             F.col("q")[2].alias("p99"))


def approx_top_routes(spark: SparkSession, root: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Routes holding at least ``share`` of resolved bookings, with their counts.

    Route counts are exact (a map-side combined ``groupBy``), which meets any
    error bound; the total is one scalar aggregate.
    """
    build = Build(spark, root, "top-routes")
    resolved = build.resolve(FLIGHTS).filter(F.col("flight_sk").isNotNull())
    routes = resolved.groupBy(F.col("v_origin").alias("origin"), F.col("v_destination").alias("destination"))
    counts = materialize(routes.agg(F.count(F.lit(1)).alias("bookings_estimate")), build.path("route_counts"))
    total = counts.agg(F.sum("bookings_estimate")).first()[0] or 0
    return counts.filter(F.col("bookings_estimate") >= F.lit(share * total))


def approx_ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Arrival-lag percentiles (days) of accepted bookings per booking month."""
    accepted = Build(spark, root, "approx-lag").accepted.filter(F.col("booking_date").isNotNull())
    lag = F.datediff(F.to_date("_ingested_at"), F.col("booking_date"))
    return accepted.groupBy(F.trunc("booking_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.percentile_approx(lag, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("q"),
    ).select("month", "bookings", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"),
             F.col("q")[2].cast("int").alias("p99"))


def seasonal_forecast(daily: DataFrame, key: str, date_col: str, count_col: str, horizon_days: int = FORECAST_DAYS,
                      half_life: float = HALF_LIFE_WEEKS, keys: DataFrame | None = None, end=None) -> DataFrame:
    """Forecast each coming day by a weighted mean of all earlier days of its weekday.

    ``daily`` has one row per (key, day) with bookings; days without a row count
    as zero.  A day's weight halves with every ``half_life`` weeks that it lies
    back.  History runs from the first day in ``daily`` to ``end``, by default
    its latest day.  ``keys`` adds keys without history (forecast zero).  The
    work is one aggregation per (key, weekday), joined to each key's coming days.
    """
    span = daily.agg(F.min(date_col), F.max(date_col)).first()
    first, end = span[0], end or span[1]
    if first is None:
        return daily.sparkSession.createDataFrame(
            [], f"{key} string, forecast_date date, weekday int, forecast_bookings double, "
                f"history_weeks int, last_history_date date")
    fade, days = 0.5 ** (1 / half_life), (end - first).days
    weight = F.pow(F.lit(fade), F.floor(F.datediff(F.lit(end), date_col) / 7))
    per_weekday = daily.groupBy(key, F.dayofweek(date_col).alias("weekday")).agg(F.sum(weight * F.col(count_col)).alias("total"))
    keys = daily.select(key) if keys is None else keys.select(key).unionByName(daily.select(key))
    coming = F.sequence(F.date_add(F.lit(end), 1), F.date_add(F.lit(end), horizon_days))
    grid = keys.distinct().withColumn("forecast_date", F.explode(coming)).withColumn("weekday", F.dayofweek("forecast_date"))
    # How often the weekday occurs in history, and the sum of these days' weights.
    back = F.pmod(F.dayofweek(F.lit(end)) - F.col("weekday"), F.lit(7))
    times = F.greatest(F.floor((F.lit(days) - back) / 7) + 1, F.lit(0))
    weights = F.greatest((1 - F.pow(F.lit(fade), times)) / (1 - fade), F.lit(1e-9))
    return grid.join(per_weekday, [key, "weekday"], "left").select(
        key, "forecast_date", "weekday", (F.coalesce(F.col("total"), F.lit(0.0)) / weights).alias("forecast_bookings"),
        F.lit(days // 7 + 1).alias("history_weeks"), F.lit(end).cast("date").alias("last_history_date"),
    )


def _daily_bookings(build: Build) -> DataFrame:
    dated = build.silver_bookings.filter(F.col("booking_date").isNotNull())
    return dated.groupBy("airport_id", "booking_date").agg(F.count(F.lit(1)).alias("bookings"))


def booking_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily bookings per airport forecast for the next four weeks from all history.

    Airports are those of the airport feed plus any id seen in accepted bookings.
    """
    build = Build(spark, root, "demand-forecast")
    airports = read_feed(build.spark, root, AIRPORTS).filter(F.col("airport_id").isNotNull())
    return seasonal_forecast(_daily_bookings(build), "airport_id", "booking_date", "bookings", keys=airports)


def booking_demand_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well the forecast, given all bookings but the last four weeks, predicts these, per airport.

    Compared with repeating the last week before them.
    """
    build = Build(spark, root, "forecast-backtest")
    return backtest(materialize(_daily_bookings(build), build.path("daily_bookings")))


def backtest(daily: DataFrame, held_out: int = FORECAST_DAYS) -> DataFrame:
    """Errors of :func:`seasonal_forecast` over the last ``held_out`` days of ``daily``, per airport_id."""
    last = daily.agg(F.max("booking_date")).first()[0]
    end = last - dt.timedelta(days=held_out) if last else None
    known = daily.filter(F.col("booking_date") <= F.lit(end))
    days = daily.select("airport_id").distinct().withColumn(
        "day", F.explode(F.sequence(F.date_add(F.lit(end), 1), F.date_add(F.lit(end), held_out)))) if last else \
        daily.selectExpr("airport_id", "booking_date as day")
    days = days.withColumn("weekday", F.dayofweek("day"))
    forecast = seasonal_forecast(known, "airport_id", "booking_date", "bookings", held_out, end=end).selectExpr(
        "airport_id", "forecast_date as day", "forecast_bookings")
    actual = daily.selectExpr("airport_id", "booking_date as day", "bookings")
    week = known.filter(F.col("booking_date") > F.date_sub(F.lit(end), 7)).select(
        "airport_id", F.dayofweek("booking_date").alias("weekday"), F.col("bookings").alias("naive"))
    joined = days.join(actual, ["airport_id", "day"], "left").join(forecast, ["airport_id", "day"], "left") \
        .join(week, ["airport_id", "weekday"], "left").fillna(0, ["bookings", "forecast_bookings", "naive"])
    rmse = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("bookings"), 2)))
    return joined.groupBy("airport_id").agg(
        F.sum("bookings").alias("actual_bookings"), F.sum("forecast_bookings").alias("forecast_bookings"),
        rmse("forecast_bookings").alias("rmse"), rmse("naive").alias("naive_rmse"))
