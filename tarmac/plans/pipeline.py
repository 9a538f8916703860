"""One build of the batch layers, materialized table by table.

:class:`Build` reads the raw feeds under ``root`` and writes each layer it is
asked for - booking survivors, silver, quarantine, dimension histories,
dimensions, fact - once, under a fresh folder of the shared work area.  Later
steps read the written tables back, so every layer is computed once, lineage
stays short, and a lost executor only recomputes from the last table.

``before`` restricts every feed to rows that landed before an instant, which
is how incremental loads see "the data known at their time"; ``feeds``
replaces the raw tables with rows the caller supplies (the bronze tables a
stream wrote), and ``fold`` builds history run by run instead of in one pass.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import surrogate_key
from tarmac.operators.asof import hot_keys, is_small, join_as_of
from tarmac.operators.scd2 import backdate, run_sources, scd2_merge, scd2_rebuild
from tarmac.plans import silver
from tarmac.session import new_run_dir, path_exists, prepare
from tarmac.sources.feeds import AIRPORTS, BOOKINGS, DIMENSIONS, FLIGHTS, PASSENGERS, FeedSpec, read_feed
from tarmac.sources.tables import materialize, write_table

FACT_COLUMNS = ("booking_id", "passenger_sk", "flight_sk", "airport_sk", "amount", "booking_date")


def dimension_rows(history: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every version with its surrogate key, in the published column order."""
    with_sk = history.withColumn(spec.sk, surrogate_key(spec.key, "valid_from"))
    return with_sk.select(*spec.dim_order)


# Version attributes carried along with each surrogate key, so reports that
# group fact rows by a dimension attribute read them from the resolved rows
# instead of joining the fact to the dimension a second time.
CARRIED = {
    "passengers": {"passenger_sk": "passenger_sk", "nationality": "v_nationality"},
    "flights": {
        "flight_sk": "flight_sk", "airline": "v_airline", "origin": "v_origin",
        "destination": "v_destination", "flight_date": "v_flight_date",
    },
    "airports": {"airport_sk": "airport_sk", "airport_id": "v_airport_id"},
}


def resolve_keys(facts: DataFrame, dims: dict[str, DataFrame], at: str = "booking_date",
                 carry: bool = False, small: dict[str, bool] | None = None,
                 known_before: str | None = None, split_hot: bool = True) -> DataFrame:
    """Swap each business id for the surrogate key of the version valid on ``at``.

    Passengers, then flights, then airports; each lookup is an independent
    left as-of join, so a miss on one leaves the others untouched.  With
    ``carry`` the matched versions' attributes come along (``v_`` columns).
    ``small`` passes per-dimension broadcast decisions already measured;
    ``known_before`` resolves each row against history as of its own instant.
    Only the dimensions in ``dims`` are looked up.  Hot keys are counted in
    ``facts`` before the first join, so pass materialized rows.
    """
    out = facts
    wanted = [spec for spec in (PASSENGERS, FLIGHTS, AIRPORTS) if spec.entity in dims]
    small = small or {spec.entity: is_small(dims[spec.entity]) for spec in wanted}
    hot = {spec.entity: hot_keys(facts, spec.key) for spec in wanted if split_hot and not small[spec.entity]}
    for spec in wanted:
        take = CARRIED[spec.entity] if carry else {spec.sk: spec.sk}
        out = join_as_of(out, dims[spec.entity], spec.key, at, take, small=small[spec.entity],
                         known_before=known_before, split_hot=split_hot, hot=hot.get(spec.entity))
    return out


class Build:
    """Lazily materialized layers of one pipeline build."""

    def __init__(self, spark: SparkSession, root: str, label: str = "build", before=None, fold: bool = False,
                 work: str | None = None, feeds: dict[str, DataFrame] | None = None,
                 initial_valid_from: str | None = None):
        self.spark = prepare(spark)
        self.root = root
        self.feeds = feeds or {}
        self.before = before
        self.initial_valid_from = initial_valid_from
        self.fold = fold
        self.work = work or new_run_dir(spark, label)
        self._histories: dict[str, DataFrame] = {}
        self._dimensions: dict[str, DataFrame] = {}

    # raw feeds -------------------------------------------------------------
    def feed(self, spec: FeedSpec) -> DataFrame:
        """Raw rows of a feed: the given tables, or rows the caller supplied (e.g. bronze)."""
        rows = self.feeds.get(spec.entity)
        if rows is None:
            rows = read_feed(self.spark, self.root, spec)
        if self.before is not None:
            rows = rows.filter(F.col("_ingested_at") < F.lit(self.before).cast("timestamp"))
        return rows

    def path(self, name: str) -> str:
        return f"{self.work}/{name}"

    # silver ------------------------------------------------------------------
    @cached_property
    def survivors(self) -> DataFrame:
        """Booking survivors of steps 1-3 with ``failed_rules``, written once."""
        return materialize(silver.booking_survivors(self.feed(BOOKINGS)), self.path("booking_survivors"))

    @cached_property
    def silver_bookings(self) -> DataFrame:
        """Accepted bookings; survivors are only written too if another table needs them."""
        written = self.__dict__.get("survivors")
        survivors = silver.booking_survivors(self.feed(BOOKINGS)) if written is None else written
        return materialize(silver.silver_rows(survivors), self.path("silver_bookings"))

    @cached_property
    def quarantine(self) -> DataFrame:
        return materialize(silver.quarantine_rows(self.survivors), self.path("quarantine_bookings"))

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted survivors with arrival columns (silver rows plus lineage)."""
        return silver.accepted(self.survivors)

    # history ---------------------------------------------------------------
    def run_sources(self, spec: FeedSpec) -> DataFrame:
        cleaned = silver.clean_dimension(self.feed(spec), spec)
        return run_sources(cleaned, spec.key, spec.tracked)

    def history(self, spec: FeedSpec) -> DataFrame:
        """The dimension's version history, built on first use."""
        if spec.entity not in self._histories:
            self._histories[spec.entity] = self._build_history(spec)
        return self._histories[spec.entity]

    def _build_history(self, spec: FeedSpec) -> DataFrame:
        """Run-by-run fold (persisted per run), or the one-pass rebuild left lazy.

        The one-pass form is cheap to recompute from the feed (one shuffle on
        the key), so only the dimension built from it is written.
        """
        if not self.fold:
            return scd2_rebuild(self.run_sources(spec), spec.key, spec.tracked)
        sources = materialize(self.run_sources(spec), self.path(f"run_sources_{spec.entity}"), ["run_at"])
        return fold_runs(self.spark, sources, spec, self.path(f"snapshot_{spec.entity}"))

    def dimension(self, spec: FeedSpec) -> DataFrame:
        """The published dimension (every version with its surrogate key), written once."""
        if spec.entity not in self._dimensions:
            history = self.history(spec)
            if self.initial_valid_from:
                history = backdate(history, spec.key, self.initial_valid_from)
            self._dimensions[spec.entity] = materialize(dimension_rows(history, spec), self.path(f"dim_{spec.entity}"))
        return self._dimensions[spec.entity]

    # fact ----------------------------------------------------------------------
    def resolve(self, *specs: FeedSpec) -> DataFrame:
        """Silver bookings with the surrogate keys and attributes of the versions
        that were valid in the given dimensions.  Not written."""
        dims = {spec.entity: self.dimension(spec) for spec in specs}
        facts = self.silver_bookings.select("booking_id", "passenger_id", "flight_id", "airport_id",
                                            "amount", "booking_date")
        return resolve_keys(facts, dims, carry=True)

    @cached_property
    def resolved(self) -> DataFrame:
        """Silver bookings resolved against all three dimensions.  Not written."""
        return self.resolve(*DIMENSIONS)

    @cached_property
    def fact(self) -> DataFrame:
        """The booking fact table (written after the dimensions)."""
        return materialize(self.resolved.select(*FACT_COLUMNS), self.path("fact_bookings"))


def fold_runs(spark: SparkSession, sources: DataFrame, spec: FeedSpec, root: str) -> DataFrame:
    """Fold extract runs into history one run at a time, persisting each result.

    ``sources`` holds one row per (run_at, key), partitioned by ``run_at`` so
    each run's read is pruned to its own files.  Closed versions are written
    once, into a folder of the run that closed them; the open versions are
    rewritten per run.  Run ``n``'s history is the closed folders of runs up to
    ``n`` plus its open set.
    """
    runs = [r[0] for r in sources.select("run_at").distinct().orderBy("run_at").collect()]
    columns = [spec.key, *spec.tracked, "valid_from", "valid_to"]
    open_versions = None
    closed_paths: list[str] = []
    for i, run_at in enumerate(runs):
        source = sources.filter(F.col("run_at") == F.lit(run_at)).drop("run_at")
        merged = scd2_merge(open_versions, source, spec.key, spec.tracked, run_at, distinct=True)
        run_path = f"{root}/run_{i:04d}"
        write_table(merged.withColumn("open", F.col("valid_to").isNull()), run_path, partition_by=["open"])
        if path_exists(spark, f"{run_path}/open=false"):
            closed_paths.append(f"{run_path}/open=false")
        open_path = f"{run_path}/open=true"
        open_versions = (spark.read.parquet(open_path).select(*columns) if path_exists(spark, open_path)
                         else None)
    paths = closed_paths + ([open_path] if open_versions is not None else [])
    if not paths:
        return sources.drop("run_at").limit(0).select(
            spec.key, *spec.tracked, F.lit(None).cast("timestamp").alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"))
    return spark.read.parquet(*paths).select(*columns)
