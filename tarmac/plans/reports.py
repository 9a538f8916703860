"""Business reports over silver bookings and the resolved booking fact.

Reports that group fact rows by a dimension attribute read the attribute of
the version each booking resolved to (carried by the fact build), which is
the same as joining the fact to the dimension on its surrogate key.  Every
aggregation is a plain ``groupBy`` with partial (map-side) aggregation, so a
hot airport or passenger is pre-reduced in each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tarmac.functions import BOOKING_RULES, all_pass, money_total, to_money
from tarmac.operators.ordered import max_gap
from tarmac.operators.quantiles import exact_quantiles
from tarmac.operators.sizing import broadcast_if_small
from tarmac.plans import silver
from tarmac.plans.pipeline import Build
from tarmac.plans.sql_text import GOLD, SILVER
from tarmac.session import prepare
from tarmac.sources.tables import materialize
from tarmac.operators.dedup import keep_last
from tarmac.sources.feeds import AIRPORTS, ARRIVAL_ORDER, BOOKINGS, FLIGHTS, PASSENGERS, read_feed, read_manifest

REVENUE = "decimal(20,2)"
TOP_PASSENGERS = 100
OUTLIER_FENCE_IQR = 3.0


def _month(c: str = "booking_date"):
    return F.trunc(F.col(c), "month").alias("month")


def _revenue(c: str = "amount"):
    return money_total(c).cast(REVENUE).alias("revenue")


def revenue_by_nationality_at_booking(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and revenue by the nationality of the passenger version valid on the booking date."""
    resolved = Build(spark, root, "revenue-nationality").resolve(PASSENGERS)
    return resolved.groupBy(F.col("v_nationality").alias("nationality")).agg(
        F.count(F.lit(1)).alias("bookings"), _revenue())


def revenue_by_airport_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bookings and revenue per airport version valid at booking time."""
    resolved = Build(spark, root, "revenue-airport-month").resolve(AIRPORTS)
    return resolved.filter(F.col("booking_date").isNotNull()).groupBy(
        F.col("v_airport_id").alias("airport_id"), _month()).agg(F.count(F.lit(1)).alias("bookings"), _revenue())


def revenue_by_airline_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bookings and revenue per airline, as the flight was known on the booking date."""
    resolved = Build(spark, root, "revenue-airline-month").resolve(FLIGHTS)
    return resolved.filter(F.col("booking_date").isNotNull()).groupBy(
        F.col("v_airline").alias("airline"), _month()).agg(F.count(F.lit(1)).alias("bookings"), _revenue())


def revenue_restatement_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's revenue, as reported at its end, has moved since through late bookings and corrections.

    A valid booking row stands from its arrival until the next valid row of that
    booking arrives.  So one pass over each booking's rows tells which of them
    stood at the end of its own month, and which stands now.  The reported
    revenue plus late and correction revenue is the current revenue.
    """
    rows = silver.type_bookings(silver.drop_blank(read_feed(prepare(spark), root, BOOKINGS)))
    valid = rows.filter(F.col("booking_date").isNotNull() & all_pass(BOOKING_RULES)).select(
        "booking_id", F.trunc("booking_date", "month").alias("booking_month"), to_money("amount").alias("amount"), *ARRIVAL_ORDER)
    until = F.lead("_ingested_at").over(Window.partitionBy("booking_id").orderBy(*ARRIVAL_ORDER))
    closing = F.add_months("booking_month", 1).cast("timestamp")
    standing = valid.withColumn("until", until).select(
        "booking_id", "booking_month", F.when((F.col("_ingested_at") < closing) & (F.col("until").isNull() | (F.col("until") >= closing)), F.col("amount")).alias("reported"),
        F.when(F.col("until").isNull(), F.col("amount")).alias("current"))
    # at most one row of a booking stands at any time, so each maximum is a single amount
    bookings = standing.groupBy("booking_id", "booking_month").agg(F.max("reported").alias("reported"), F.max("current").alias("current"))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(REVENUE)
    late = F.when(F.col("reported").isNull(), F.col("current"))
    months = bookings.filter("reported is not null or current is not null").groupBy("booking_month").agg(
        F.count("reported").alias("reported_bookings"), total(F.col("reported")).alias("reported_revenue"), total(late).alias("late_revenue"),
        F.count("current").alias("current_bookings"), total(F.col("current")).alias("current_revenue"))
    moved = (F.col("current_revenue") - F.col("reported_revenue") - F.col("late_revenue")).cast(REVENUE)
    return months.select("booking_month", "reported_bookings", "reported_revenue", "late_revenue", moved.alias("correction_revenue"), "current_bookings", "current_revenue")


def bookings_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and revenue per origin-destination of the flight version valid on the booking date."""
    resolved = Build(spark, root, "bookings-route").resolve(FLIGHTS)
    return resolved.filter(F.col("flight_sk").isNotNull()).groupBy(
        F.col("v_origin").alias("origin"), F.col("v_destination").alias("destination"),
    ).agg(F.count(F.lit(1)).alias("bookings"), _revenue())


def booking_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """How many days before the flight passengers book, per airline of the matched version."""
    resolved = Build(spark, root, "lead-time").resolve(FLIGHTS)
    rows = resolved.filter(F.col("flight_sk").isNotNull() & F.col("v_flight_date").isNotNull()
                           & F.col("booking_date").isNotNull())
    lead = F.datediff(F.col("v_flight_date"), F.col("booking_date"))
    return rows.groupBy(F.col("v_airline").alias("airline")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg(lead).cast("double").alias("mean_lead_days"),
        F.count_if(lead < 0).alias("negative_lead"),
        F.max(lead).cast("int").alias("max_lead_days"),
    )


def airport_daily_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Daily bookings, revenue and distinct passengers per airport id as received."""
    silver = Build(spark, root, "airport-daily").silver_bookings
    return silver.filter(F.col("booking_date").isNotNull()).groupBy("airport_id", "booking_date").agg(
        F.count(F.lit(1)).alias("bookings"), _revenue(), F.count_distinct("passenger_id").alias("passengers"))


def passenger_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per passenger: bookings, spend, first and last booking date, distinct flights."""
    silver = Build(spark, root, "passenger-summary").silver_bookings
    return silver.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        money_total("amount").cast(REVENUE).alias("total_amount"),
        F.min("booking_date").alias("first_booking_date"),
        F.max("booking_date").alias("last_booking_date"),
        F.count_distinct("flight_id").alias("distinct_flights"),
    )


def top_passengers_by_spend(spark: SparkSession, root: str, top: int = TOP_PASSENGERS) -> DataFrame:
    """The ``top`` passengers by total spend (ties by passenger_id), ranked from 1.

    ``orderBy().limit()`` plans a per-partition top-k merged once, so only
    ``top`` rows per task leave the aggregation.
    """
    silver = Build(spark, root, "top-passengers").silver_bookings
    totals = silver.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("bookings"), money_total("amount").cast(REVENUE).alias("total_amount"))
    best = totals.orderBy(F.col("total_amount").desc_nulls_last(), F.col("passenger_id").asc_nulls_first()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_amount").desc_nulls_last(), F.col("passenger_id").asc_nulls_first())))
    return ranked.select(F.col("rank").cast("int"), "passenger_id", "bookings", "total_amount")


def _lag_days():
    return F.datediff(F.to_date("_ingested_at"), F.col("booking_date"))


def ingest_lag_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How late accepted bookings arrived after their booking date, per booking month."""
    accepted = Build(spark, root, "ingest-lag").accepted
    lag = _lag_days()
    return accepted.filter(F.col("booking_date").isNotNull()).groupBy(_month()).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(lag >= 3).alias("late_3d"),
        F.count_if(lag >= 31).alias("late_31d"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def amount_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Accepted bookings priced above ``Q3 + 3 * IQR`` of their airport.

    Quartiles are exact with linear interpolation (see
    :func:`~tarmac.operators.quantiles.exact_quantiles`).  The per-airport fence
    table has one row per airport id; it is broadcast back to the bookings
    only after its row count is checked, else joined by shuffle.
    """
    build = Build(spark, root, "amount-outliers")
    silver = build.silver_bookings
    quartiles = exact_quantiles(silver, ["airport_id"], "amount", [0.25, 0.75])
    fences = quartiles.select(
        F.col("airport_id").alias("__airport"),
        (F.col("q1") + F.lit(OUTLIER_FENCE_IQR) * (F.col("q1") - F.col("q0"))).alias("fence"),
    )
    fences = broadcast_if_small(materialize(fences, build.path("fences")))
    flagged = silver.join(fences, silver["airport_id"] == fences["__airport"])
    return flagged.filter(F.col("amount") > F.col("fence")).select("booking_id", "airport_id", "amount", "fence")


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: files landed, first and last landing, and the longest silence in hours.

    Gaps between consecutive landings are found per landing day and across
    day boundaries, so no task orders an entity's whole file list; files
    sharing an instant give a gap of zero.
    """
    spark = prepare(spark)
    landed = read_manifest(spark, root)
    summary = landed.groupBy("entity").agg(
        F.count(F.lit(1)).alias("files"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    gaps = max_gap(landed, "landed_at", F.to_date("landed_at"), ["entity"])
    return summary.join(gaps, "entity").select(
        "entity", "files", "first_landed_at", "last_landed_at",
        (F.col("max_gap_seconds") / 3600.0).alias("max_gap_hours"))

# Reference SQL (DuckDB over the raw tables) stating what each report returns.
REVENUE_BY_NATIONALITY_AT_BOOKING_SQL = GOLD + """
SELECT d.nationality, count(*) AS bookings, CAST(sum(CAST(f.amount AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue
FROM fact f LEFT JOIN passengers_dim d ON f.passenger_sk = d.passenger_sk
GROUP BY d.nationality"""

REVENUE_BY_AIRPORT_MONTH_SQL = GOLD + """
SELECT d.airport_id, CAST(date_trunc('month', f.booking_date) AS DATE) AS month, count(*) AS bookings,
       CAST(sum(CAST(f.amount AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue
FROM fact f LEFT JOIN airports_dim d ON f.airport_sk = d.airport_sk
WHERE f.booking_date IS NOT NULL
GROUP BY ALL"""

REVENUE_BY_AIRLINE_MONTH_SQL = GOLD + """
SELECT d.airline, CAST(date_trunc('month', f.booking_date) AS DATE) AS month, count(*) AS bookings,
       CAST(sum(CAST(f.amount AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue
FROM fact f LEFT JOIN flights_dim d ON f.flight_sk = d.flight_sk
WHERE f.booking_date IS NOT NULL
GROUP BY ALL"""

BOOKINGS_BY_ROUTE_SQL = GOLD + """
SELECT d.origin, d.destination, count(*) AS bookings,
       CAST(sum(CAST(f.amount AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN flights_dim d ON f.flight_sk = d.flight_sk
GROUP BY ALL"""

BOOKING_LEAD_TIME_SQL = GOLD + """
SELECT d.airline, count(*) AS bookings, avg(d.flight_date - f.booking_date) AS mean_lead_days,
       count(*) FILTER (WHERE d.flight_date - f.booking_date < 0) AS negative_lead,
       CAST(max(d.flight_date - f.booking_date) AS INTEGER) AS max_lead_days
FROM fact f JOIN flights_dim d ON f.flight_sk = d.flight_sk
WHERE d.flight_date IS NOT NULL AND f.booking_date IS NOT NULL
GROUP BY ALL"""

AIRPORT_DAILY_BOOKINGS_SQL = SILVER + """
SELECT airport_id, booking_date, count(*) AS bookings,
       CAST(sum(CAST(amount AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT passenger_id) AS passengers
FROM silver WHERE booking_date IS NOT NULL GROUP BY ALL"""

PASSENGER_SPEND_SUMMARY_SQL = SILVER + """
SELECT passenger_id, count(*) AS bookings, CAST(sum(CAST(amount AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_amount,
       min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date,
       count(DISTINCT flight_id) AS distinct_flights
FROM silver GROUP BY passenger_id"""

TOP_PASSENGERS_BY_SPEND_SQL = SILVER + """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, passenger_id) AS INTEGER) AS rank,
       passenger_id, bookings, total_amount
FROM (SELECT passenger_id, count(*) AS bookings,
             CAST(sum(CAST(amount AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_amount
      FROM silver GROUP BY passenger_id)
ORDER BY total_amount DESC NULLS LAST, passenger_id LIMIT 100"""

INGEST_LAG_BY_MONTH_SQL = SILVER + """
SELECT CAST(date_trunc('month', booking_date) AS DATE) AS month, count(*) AS bookings,
       count(*) FILTER (WHERE CAST(timezone('UTC', _ingested_at) AS DATE) - booking_date >= 3) AS late_3d,
       count(*) FILTER (WHERE CAST(timezone('UTC', _ingested_at) AS DATE) - booking_date >= 31) AS late_31d,
       CAST(max(CAST(timezone('UTC', _ingested_at) AS DATE) - booking_date) AS INTEGER) AS max_lag_days
FROM silver WHERE booking_date IS NOT NULL GROUP BY ALL"""

AMOUNT_OUTLIER_FLAGS_SQL = SILVER + """,
fences AS (
  SELECT airport_id, quantile_cont(amount, 0.75) + 3 * (quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25)) AS fence
  FROM silver WHERE amount IS NOT NULL GROUP BY airport_id)
SELECT s.booking_id, s.airport_id, s.amount, f.fence
FROM silver s JOIN fences f ON s.airport_id = f.airport_id WHERE s.amount > f.fence"""

FEED_FRESHNESS_SQL = """
SELECT entity, count(*) AS files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       max(gap) AS max_gap_hours
FROM (SELECT entity, landed_at,
             epoch(landed_at - lag(landed_at) OVER (PARTITION BY entity ORDER BY landed_at)) / 3600.0 AS gap
      FROM landed_files)
GROUP BY entity"""


def revenue_by_loyalty_tier(spark: SparkSession, root: str) -> DataFrame:
    """Accepted bookings and revenue by each passenger's latest loyalty tier.

    The tier is not a pinned passenger column: it arrives only in files whose
    header added it, so it is read from the rescued JSON of passenger rows.
    Each passenger's latest non-null tier (arrival order) is joined to
    bookings pre-aggregated per passenger, so the join carries one row per
    passenger on each side; passengers without a tier form the null group.
    """
    build = Build(spark, root, "loyalty-tier")
    rows = build.feed(PASSENGERS)
    tier = F.from_json("_rescued_data", MapType(StringType(), StringType()))["loyalty_tier"]
    tiers = keep_last(rows.withColumn("loyalty_tier", tier).filter(F.col("loyalty_tier").isNotNull()),
                      ["passenger_id"], list(ARRIVAL_ORDER)).select("passenger_id", "loyalty_tier")
    per_passenger = build.silver_bookings.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("n"), money_total("amount").alias("r"))
    joined = per_passenger.join(tiers, "passenger_id", "left")
    return joined.groupBy("loyalty_tier").agg(
        F.sum("n").cast("bigint").alias("bookings"), F.sum("r").cast(REVENUE).alias("revenue"),
        F.count(F.lit(1)).alias("passengers"))


REVENUE_BY_LOYALTY_TIER_SQL = SILVER + """,
tiers AS (
  SELECT passenger_id, arg_max(_rescued_data ->> '$.loyalty_tier', (_ingested_at, _source_file, _line)) AS loyalty_tier
  FROM passenger_rows WHERE (_rescued_data ->> '$.loyalty_tier') IS NOT NULL GROUP BY passenger_id),
per_passenger AS (
  SELECT passenger_id, count(*) AS n, sum(CAST(amount AS DECIMAL(10,2))) AS r FROM silver GROUP BY passenger_id)
SELECT t.loyalty_tier, sum(p.n) AS bookings, CAST(sum(p.r) AS DECIMAL(20,2)) AS revenue, count(*) AS passengers
FROM per_passenger p LEFT JOIN tiers t USING (passenger_id)
GROUP BY t.loyalty_tier"""


# The books at each month's end are built one by one here, and compared booking by booking.
REVENUE_RESTATEMENT_BY_MONTH_SQL = SILVER + """,
valid AS (
  SELECT booking_id, date_trunc('month', booking_date)::DATE AS booking_month, amount::DECIMAL(10,2) AS amount, _ingested_at, _source_file, _line
  FROM typed WHERE booking_date IS NOT NULL AND booking_id IS NOT NULL AND passenger_id IS NOT NULL AND airport_id IS NOT NULL
    AND flight_id IS NOT NULL AND COALESCE(amount > 0, false)
),
ends AS (SELECT DISTINCT booking_month AS closed, timezone('UTC', (booking_month + INTERVAL 1 MONTH)::TIMESTAMP) AS at FROM valid),
reported AS (
  SELECT closed AS booking_month, booking_id, amount FROM (
    SELECT e.closed, v.*, row_number() OVER (PARTITION BY e.closed, booking_id ORDER BY _ingested_at DESC, _source_file DESC, _line DESC) AS rn
    FROM ends e JOIN valid v ON v._ingested_at < e.at) WHERE rn = 1 AND booking_month = closed
),
now AS (
  SELECT booking_month, booking_id, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY _ingested_at DESC, _source_file DESC, _line DESC) AS rn FROM valid) WHERE rn = 1
)
SELECT booking_month, count(r.amount) AS reported_bookings, COALESCE(sum(r.amount), 0)::DECIMAL(20,2) AS reported_revenue,
       COALESCE(sum(n.amount) FILTER (WHERE r.amount IS NULL), 0)::DECIMAL(20,2) AS late_revenue,
       COALESCE(sum(COALESCE(n.amount, 0) - r.amount) FILTER (WHERE r.amount IS NOT NULL), 0)::DECIMAL(20,2) AS correction_revenue,
       count(n.amount) AS current_bookings, COALESCE(sum(n.amount), 0)::DECIMAL(20,2) AS current_revenue
FROM reported r FULL JOIN now n USING (booking_month, booking_id) GROUP BY booking_month"""
