"""Dimension history jobs: snapshots, published dimensions and history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.scd2 import classify_runs, require_keys, run_sources
from tarmac.plans import silver
from tarmac.plans.pipeline import Build
from tarmac.plans.sql_text import ALL_HISTORY, _clean_expr, history_ctes, utc_date_sql, with_ctes
from tarmac.plans.warehouse import Warehouse
from tarmac.session import new_run_dir, prepare
from tarmac.sources.feeds import AIRPORTS, DIMENSIONS, FLIGHTS, PASSENGERS, FeedSpec, read_feed

AS_OF_DAY = "2025-02-15"


def _snapshot(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """Fold every extract run of ``spec`` into history, persisting after each run."""
    build = Build(spark, root, f"snapshot-{spec.entity}", fold=True)
    return build.history(spec)


def snapshot_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of passengers, one row per version."""
    return _snapshot(spark, root, PASSENGERS)


def snapshot_flights(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of flights, one row per version."""
    return _snapshot(spark, root, FLIGHTS)


def snapshot_airports(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of airports, one row per version."""
    return _snapshot(spark, root, AIRPORTS)


def _dimension(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """Take one extract run after the other, replacing the stored dimension each time."""
    rows, warehouse = read_feed(prepare(spark), root, spec), Warehouse(spark, new_run_dir(spark, f"dim-{spec.entity}"))
    runs = [r[0] for r in rows.select("_ingested_at").distinct().orderBy("_ingested_at").collect()]
    for number, run_at in enumerate(runs or [None]):  # a feed without rows gives an empty dimension
        warehouse.add_runs(spec, rows.where(F.col("_ingested_at") == F.lit(run_at)), f"run={number}")
        warehouse.publish(spec)
    return warehouse.dimension(spec)


def dim_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Every passenger version with ``passenger_sk``; rebuilt and replaced each run."""
    return _dimension(spark, root, PASSENGERS)


def dim_flights(spark: SparkSession, root: str) -> DataFrame:
    """Every flight version with ``flight_sk``; rebuilt and replaced each run."""
    return _dimension(spark, root, FLIGHTS)


def dim_airports(spark: SparkSession, root: str) -> DataFrame:
    """Every airport version with ``airport_sk``; rebuilt and replaced each run."""
    return _dimension(spark, root, AIRPORTS)


def change_detection(spark: SparkSession, root: str) -> DataFrame:
    """Every key of every extract run classified new, changed or unchanged."""
    spark = prepare(spark)
    parts = []
    for spec in DIMENSIONS:
        sources = run_sources(silver.clean_dimension(read_feed(spark, root, spec), spec), spec.key, spec.tracked)
        classified = classify_runs(require_keys(sources, spec.key, spec.entity), spec.key, spec.tracked)
        parts.append(classified.select(
            F.lit(spec.entity).alias("entity"), F.col(spec.key).alias("business_key"),
            "run_at", "status",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys that one extract run sends on several lines, with the line that the history keeps."""
    spark = prepare(spark)
    out = None
    for spec in DIMENSIONS:
        rows = silver.clean_dimension(read_feed(spark, root, spec), spec).filter(F.col(spec.key).isNotNull())
        line = F.struct("_source_file", "_line")
        content = F.to_json(F.struct(*spec.tracked), {"ignoreNullFields": "false"})
        found = rows.groupBy(F.col("_ingested_at").alias("run_at"), F.col(spec.key).alias("business_key")).agg(
            F.count_distinct(line).alias("lines"), F.count_distinct(content).alias("variants"), F.min(line).alias("kept"))
        part = found.filter("lines > 1").select(
            F.lit(spec.entity).alias("entity"), "run_at", "business_key", "lines", "variants",
            F.col("kept._source_file").alias("kept_file"), F.col("kept._line").alias("kept_line"))
        out = part if out is None else out.unionByName(part)
    return out


def dimension_as_of(spark: SparkSession, root: str, day: str = AS_OF_DAY) -> DataFrame:
    """Each passenger as known on ``day``: the version whose date-grain validity covers it."""
    build = Build(spark, root, "dimension-as-of")
    dim = build.dimension(PASSENGERS)
    d = F.lit(day).cast("date")
    valid = (F.to_date("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.to_date("valid_to")))
    return dim.filter(valid).select("passenger_id", "passenger_sk", "name", "gender", "nationality")


def current_passengers(spark: SparkSession, root: str) -> DataFrame:
    """The open version of every passenger."""
    build = Build(spark, root, "current-passengers")
    return build.dimension(PASSENGERS).filter(F.col("valid_to").isNull()).select(
        "passenger_id", "passenger_sk", "name", "gender", "nationality", "valid_from",
    )


def integrity_violations(dim: DataFrame, spec: FeedSpec) -> DataFrame:
    """Invariant violations of one versioned dimension, one row per check.

    Overlapping pairs are counted by a sweep over interval boundaries (see
    :func:`_overlap_pairs`), gaps by comparing each version with its
    predecessor; nothing pairs rows with a self-join.
    """
    key = spec.key
    by_key = Window.partitionBy(key).orderBy("valid_from", "valid_to")
    ordered = dim.select(
        key, "valid_from", "valid_to",
        F.lag("valid_to").over(by_key).alias("prev_to"),
        F.row_number().over(by_key).alias("pos"),
    )
    overlap_pairs = _overlap_pairs(dim, key)
    per_key = dim.groupBy(key).agg(F.count_if(F.col("valid_to").isNull()).alias("open_n"))
    open_bad = per_key.agg(F.count_if(F.col("open_n") != 1).alias("v"))
    gaps = ordered.agg(F.count_if((F.col("pos") > 1) & ~F.col("valid_from").eqNullSafe(F.col("prev_to"))).alias("v"))
    dup_sk = dim.groupBy(spec.sk).count().agg(F.count_if(F.col("count") > 1).alias("v"))
    label = F.lit(spec.dimension)
    return (
        open_bad.select(label.alias("dimension"), F.lit("open_versions").alias("check"), F.col("v").alias("violations"))
        .unionByName(overlap_pairs.select(label.alias("dimension"), F.lit("overlap").alias("check"),
                                          F.col("v").alias("violations")))
        .unionByName(gaps.select(label.alias("dimension"), F.lit("gap").alias("check"), F.col("v").alias("violations")))
        .unionByName(dup_sk.select(label.alias("dimension"), F.lit("duplicate_sk").alias("check"),
                                   F.col("v").alias("violations")))
    )


def _overlap_pairs(dim: DataFrame, key: str) -> DataFrame:
    """Number of version pairs of one key whose ``[valid_from, valid_to)`` intersect.

    Sweep over interval boundaries per key: each start event sees the number
    of intervals already open (started and not yet ended), which is the
    number of earlier-starting intervals it overlaps.  Summing those counts
    over all starts counts each intersecting pair once, without pairing rows.
    Ends sort before starts at the same instant (half-open intervals).
    """
    dim = dim.filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))  # empty ones meet nothing
    starts = dim.select(key, F.col("valid_from").alias("t"), F.lit(1).alias("delta"), F.lit(1).alias("is_start"))
    ends = dim.filter(F.col("valid_to").isNotNull()).select(
        key, F.col("valid_to").alias("t"), F.lit(-1).alias("delta"), F.lit(0).alias("is_start"))
    events = starts.unionByName(ends)
    w = Window.partitionBy(key).orderBy("t", "is_start").rowsBetween(Window.unboundedPreceding, -1)
    swept = events.withColumn("open_before", F.coalesce(F.sum("delta").over(w), F.lit(0)))
    return swept.filter(F.col("is_start") == 1).agg(F.coalesce(F.sum("open_before"), F.lit(0)).cast("bigint").alias("v"))


def history_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the four history invariants for the three dimensions (0 when sound)."""
    build = Build(spark, root, "history-integrity", fold=True)
    out = None
    for spec in DIMENSIONS:
        part = integrity_violations(build.dimension(spec), spec)
        out = part if out is None else out.unionByName(part)
    return out


def dimension_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keys, versions, open versions and changed keys per dimension."""
    build = Build(spark, root, "version-counts")
    out = None
    for spec in DIMENSIONS:
        per_key = build.dimension(spec).groupBy(spec.key).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("valid_to").isNull()).alias("o"),
        )
        part = per_key.agg(
            F.count(F.lit(1)).alias("keys"), F.sum("n").cast("bigint").alias("versions"),
            F.sum("o").cast("bigint").alias("open_versions"), F.count_if(F.col("n") >= 2).alias("changed_keys"),
        ).select(F.lit(spec.dimension).alias("dimension"), "keys", "versions", "open_versions", "changed_keys")
        out = part if out is None else out.unionByName(part)
    return out


def nationality_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of nationality changes between consecutive passenger versions."""
    build = Build(spark, root, "nationality-transitions")
    hist = build.history(PASSENGERS)
    w = Window.partitionBy("passenger_id").orderBy("valid_from")
    pairs = hist.select(
        "passenger_id",
        F.lag("nationality").over(w).alias("from_nationality"),
        F.col("nationality").alias("to_nationality"),
        F.lag("valid_from").over(w).alias("prev_from"),
    ).filter(F.col("prev_from").isNotNull() & ~F.col("from_nationality").eqNullSafe(F.col("to_nationality")))
    return pairs.groupBy("from_nationality", "to_nationality").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("passenger_id").alias("passengers"),
    )


def case_only_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, re-sent rows that differ from the open version only in letter case.

    For each run source row after the first run: the open version before the
    run is the key's previous appearance, and the raw text of the row that
    opened that version is carried along the key's appearances with a running
    "last opener" window, so no row is paired with more than its predecessor.
    """
    spark = prepare(spark)
    out = None
    for spec in DIMENSIONS:
        rows = read_feed(spark, root, spec)
        raw = rows.select(*[F.col(c).alias(f"raw_{c}") for c in spec.tracked], "*")
        cleaned = silver.clean_dimension(raw, spec)
        src = run_sources(cleaned, spec.key, spec.tracked, keep=[f"raw_{c}" for c in spec.tracked])
        classified = classify_runs(src, spec.key, spec.tracked)
        w = Window.partitionBy(spec.key).orderBy("run_at")
        opener = F.when(F.col("status") != "unchanged", F.struct(*[F.col(f"raw_{c}") for c in spec.tracked]))
        with_opener = classified.withColumn(
            "opener", F.last(opener, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
        raw_same = F.lit(True)
        for c in spec.tracked:
            raw_same = raw_same & F.col(f"raw_{c}").eqNullSafe(F.col(f"opener.raw_{c}"))
        # "unchanged" implies an earlier run opened the version, so the first run never counts
        counted = with_opener.filter((F.col("status") == "unchanged") & ~raw_same).agg(F.count(F.lit(1)).alias("rows"))
        part = counted.select(F.lit(spec.dimension).alias("entity"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def airport_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Current airport names held by two or more airport ids."""
    build = Build(spark, root, "airport-names")
    current = build.dimension(AIRPORTS).filter(F.col("valid_to").isNull() & F.col("airport_name").isNotNull())
    grouped = current.groupBy("airport_name").agg(
        F.sort_array(F.collect_set("airport_id")).alias("airport_ids"),
    ).withColumn("keys", F.size("airport_ids"))
    return grouped.filter(F.col("keys") >= 2)


# Reference SQL (DuckDB over the raw tables) stating what each job returns.
def _hist_sql(spec: FeedSpec, select: str) -> str:
    return with_ctes(history_ctes(spec)) + "\n" + select


SNAPSHOT_PASSENGERS_SQL = _hist_sql(PASSENGERS, "SELECT * FROM passengers_hist")
SNAPSHOT_FLIGHTS_SQL = _hist_sql(FLIGHTS, "SELECT * FROM flights_hist")
SNAPSHOT_AIRPORTS_SQL = _hist_sql(AIRPORTS, "SELECT * FROM airports_hist")
DIM_PASSENGERS_SQL = _hist_sql(PASSENGERS, "SELECT * FROM passengers_dim")
DIM_FLIGHTS_SQL = _hist_sql(FLIGHTS, "SELECT * FROM flights_dim")
DIM_AIRPORTS_SQL = _hist_sql(AIRPORTS, "SELECT * FROM airports_dim")

CHANGE_DETECTION_SQL = with_ctes(ALL_HISTORY) + "\n" + " UNION ALL ".join(
    f"""SELECT '{s.entity}' AS entity, {s.key} AS business_key, run_at,
       CASE WHEN p_run IS NULL THEN 'new'
            WHEN {' OR '.join(f'{c} IS DISTINCT FROM p_{c}' for c in s.tracked)} THEN 'changed'
            ELSE 'unchanged' END AS status
FROM {s.entity}_starts""" for s in DIMENSIONS)

DIMENSION_AS_OF_SQL = _hist_sql(PASSENGERS, f"""
SELECT passenger_id, passenger_sk, name, gender, nationality FROM passengers_dim
WHERE {utc_date_sql('valid_from')} <= DATE '{AS_OF_DAY}'
  AND (valid_to IS NULL OR DATE '{AS_OF_DAY}' < {utc_date_sql('valid_to')})""")

CURRENT_PASSENGERS_SQL = _hist_sql(PASSENGERS, """
SELECT passenger_id, passenger_sk, name, gender, nationality, valid_from FROM passengers_dim WHERE valid_to IS NULL""")

DIMENSION_VERSION_COUNTS_SQL = with_ctes(ALL_HISTORY) + "\n" + " UNION ALL ".join(
    f"""SELECT '{s.dimension}' AS dimension, count(*) AS keys, sum(n) AS versions, sum(o) AS open_versions,
       count(*) FILTER (WHERE n >= 2) AS changed_keys
FROM (SELECT {s.key}, count(*) AS n, count(*) FILTER (WHERE valid_to IS NULL) AS o FROM {s.entity}_dim GROUP BY {s.key})"""
    for s in DIMENSIONS)

NATIONALITY_TRANSITIONS_SQL = _hist_sql(PASSENGERS, """
SELECT from_nationality, to_nationality, count(*) AS transitions, count(DISTINCT passenger_id) AS passengers
FROM (SELECT passenger_id, lag(nationality) OVER w AS from_nationality, nationality AS to_nationality,
             lag(valid_from) OVER w AS prev_from
      FROM passengers_hist WINDOW w AS (PARTITION BY passenger_id ORDER BY valid_from))
WHERE prev_from IS NOT NULL AND from_nationality IS DISTINCT FROM to_nationality
GROUP BY ALL""")

AIRPORT_NAME_COLLISIONS_SQL = _hist_sql(AIRPORTS, """
SELECT airport_name, list_sort(list(DISTINCT airport_id)) AS airport_ids, CAST(count(DISTINCT airport_id) AS INTEGER) AS keys
FROM airports_dim WHERE valid_to IS NULL AND airport_name IS NOT NULL
GROUP BY airport_name HAVING count(DISTINCT airport_id) >= 2""")

HISTORY_INTEGRITY_CHECK_SQL = with_ctes(ALL_HISTORY) + "\n" + " UNION ALL ".join(
    f"""SELECT '{s.dimension}' AS dimension, 'open_versions' AS "check",
       (SELECT count(*) FROM (SELECT {s.key} FROM {s.entity}_dim GROUP BY {s.key}
                              HAVING count(*) FILTER (WHERE valid_to IS NULL) <> 1)) AS violations
UNION ALL SELECT '{s.dimension}', 'overlap',
       (SELECT count(*) FROM {s.entity}_dim x JOIN {s.entity}_dim y ON x.{s.key} = y.{s.key}
          AND (x.valid_from, x.{s.sk}) < (y.valid_from, y.{s.sk})
          AND x.valid_from < COALESCE(y.valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
          AND y.valid_from < COALESCE(x.valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00'))
UNION ALL SELECT '{s.dimension}', 'gap',
       (SELECT count(*) FROM (SELECT valid_from, lag(valid_to) OVER w AS prev_to, row_number() OVER w AS pos
                              FROM {s.entity}_dim WINDOW w AS (PARTITION BY {s.key} ORDER BY valid_from, valid_to))
        WHERE pos > 1 AND valid_from IS DISTINCT FROM prev_to)
UNION ALL SELECT '{s.dimension}', 'duplicate_sk',
       (SELECT count(*) FROM (SELECT {s.sk} FROM {s.entity}_dim GROUP BY {s.sk} HAVING count(*) > 1))"""
    for s in DIMENSIONS)


def _case_only_sql(spec: FeedSpec) -> str:
    clean = ", ".join(f"{_clean_expr(spec, c)}" for c in spec.tracked)
    raw = ", ".join(f"{c} AS raw_{c}" for c in spec.tracked)
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM p_{c}" for c in spec.tracked)
    raw_struct = "{" + ", ".join(f"'{c}': raw_{c}" for c in spec.tracked) + "}"
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in spec.tracked)
    return f"""
SELECT '{spec.dimension}' AS entity, count(*) FILTER (WHERE status = 'unchanged' AND opener IS DISTINCT FROM raw_now) AS rows
FROM (
  SELECT *, {raw_struct} AS raw_now,
         last_value(CASE WHEN status <> 'unchanged' THEN {raw_struct} END IGNORE NULLS) OVER (
           PARTITION BY {spec.key} ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opener
  FROM (
    SELECT *, CASE WHEN p_run IS NULL THEN 'new' WHEN NOT ({same}) THEN 'changed' ELSE 'unchanged' END AS status
    FROM (
      SELECT *, lag(run_at) OVER w AS p_run, {lags}
      FROM (
        SELECT run_at, {spec.key}, {", ".join(spec.tracked)}, {", ".join(f"raw_{c}" for c in spec.tracked)} FROM (
          SELECT _ingested_at AS run_at, {spec.key}, {clean}, {raw},
                 row_number() OVER (PARTITION BY _ingested_at, {spec.key} ORDER BY _source_file, _line) AS rn
          FROM {spec.table}) WHERE rn = 1)
      WINDOW w AS (PARTITION BY {spec.key} ORDER BY run_at))))"""


CASE_ONLY_CHANGES_SQL = " UNION ALL ".join(_case_only_sql(s) for s in DIMENSIONS)
