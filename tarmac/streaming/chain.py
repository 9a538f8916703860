"""The files -> bronze -> silver chain for all four feeds, run as streams.

:class:`Chain` owns one working folder holding the landing area, pinned
schemas (kept outside the feed folders), bronze tables, silver tables and
one checkpoint per hop.  Calling :meth:`Chain.land` then :meth:`Chain.refresh`
repeatedly replays arrivals: each refresh runs the bronze hop, then the
silver hop, each resuming from its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

from tarmac.functions import AIRPORT_RULES, FLIGHT_RULES, PASSENGER_RULES
from tarmac.operators.dedup import keep_first
from tarmac.plans import silver as batch_silver
from tarmac.session import new_run_dir, prepare
from tarmac.sources.feeds import AIRPORTS, ARRIVAL_ORDER, BOOKINGS, FEEDS, FLIGHTS, PASSENGERS, FeedSpec
from tarmac.sources.landing import land_files
from tarmac.sources.schema import pin_schema, pinned_names
from tarmac.streaming import hops

SILVER_LINEAGE = (
    "booking_id", "passenger_id", "flight_id", "airport_id", "amount", "booking_date", "_rescued_data",
    "last_updated", "_source_file", "_line", "_ingested_at",
)
DIMENSION_RULES = {"airports": AIRPORT_RULES, "flights": FLIGHT_RULES, "passengers": PASSENGER_RULES}
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"




def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, unless the session chose another store.

    The state of running aggregates grows with their groups; RocksDB keeps it on
    local disk instead of executor heap.  A checkpoint
    remembers its store, so this applies to new checkpoints.
    """
    if spark.conf.get(STATE_PROVIDER_CONF, DEFAULT_STATE_PROVIDER) == DEFAULT_STATE_PROVIDER:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_STATE_PROVIDER)


def _bronze_schema(pinned: StructType) -> StructType:
    return StructType(list(pinned.fields) + [
        StructField("_source_file", StringType()), StructField("_line", IntegerType()),
        StructField("_ingested_at", TimestampType())])


SILVER_SCHEMA = StructType([
    StructField("booking_id", StringType()), StructField("passenger_id", StringType()),
    StructField("flight_id", StringType()), StructField("airport_id", StringType()),
    StructField("amount", DoubleType()), StructField("booking_date", DateType()),
    StructField("_rescued_data", StringType()), StructField("last_updated", TimestampType()),
    StructField("_source_file", StringType()), StructField("_line", IntegerType()),
    StructField("_ingested_at", TimestampType()),
])
QUARANTINE_SCHEMA = StructType([
    StructField("booking_id", StringType()), StructField("passenger_id", StringType()),
    StructField("flight_id", StringType()), StructField("airport_id", StringType()),
    StructField("amount", DoubleType()), StructField("booking_date", DateType()),
    StructField("_source_file", StringType()), StructField("_line", IntegerType()),
    StructField("failed_rules", ArrayType(StringType())), StructField("_ingested_at", TimestampType()),
])


class Chain:
    """Landing, bronze and silver tables of one pipeline deployment."""

    def __init__(self, spark: SparkSession, root: str, label: str = "chain", work: str | None = None):
        self.spark = prepare(spark)
        use_rocksdb_state(self.spark)
        self.root = root
        self.work = work or new_run_dir(spark, label)
        self.landing = f"{self.work}/landing"
        self.schemas = f"{self.work}/_schemas"

    def path(self, *parts: str) -> str:
        return "/".join([self.work, *parts])

    # landing and bronze -------------------------------------------------------
    def land(self, entity: str, after=None, before=None, named: bool = False) -> int:
        return land_files(self.spark, self.root, self.landing, entity, after, before, named)

    def pinned(self, spec: FeedSpec) -> StructType:
        return pin_schema(self.spark, self.root, spec.entity, self.schemas)

    def bronze_path(self, spec: FeedSpec) -> str:
        return self.path("bronze", spec.entity)

    def run_bronze(self, spec: FeedSpec) -> None:
        hops.bronze_hop(self.spark, self.landing, spec, pinned_names(self.pinned(spec)), self.bronze_path(spec),
                        self.path("_checkpoints", f"bronze_{spec.entity}"))

    def bronze(self, spec: FeedSpec) -> DataFrame:
        schema = _bronze_schema(self.pinned(spec))
        return hops.read_batches(self.spark, self.bronze_path(spec), schema)

    def bronze_stream(self, spec: FeedSpec) -> DataFrame:
        schema = _bronze_schema(self.pinned(spec))
        return self.spark.readStream.schema(schema).parquet(self.bronze_path(spec))

    # silver bookings ------------------------------------------------------------
    def run_silver_bookings(self) -> None:
        """Clean new bronze bookings; first-seen survivors go to silver or quarantine."""
        def judged(survivors: DataFrame) -> DataFrame:
            return survivors.withColumns({"last_updated": F.current_timestamp(), "accepted": F.size("failed_rules") == 0}).select(
                *SILVER_LINEAGE, "failed_rules", "accepted")

        writer = hops.batch_writer({"bookings": judged}, {"bookings": self.path("silver", "bookings")},
                                   batch_silver.booking_survivors, ("booking_id", "_source_file", "_line"), "accepted")
        hops.run_available(self.bronze_stream(BOOKINGS).writeStream.foreachBatch(writer),
                           self.path("_checkpoints", "silver_bookings"))

    def silver_bookings(self) -> DataFrame:
        """Silver bookings with lineage columns (file, line, landing time)."""
        return self._bookings(SILVER_SCHEMA, accepted=True)

    def silver_bookings_stream(self) -> DataFrame:
        """Silver bookings as a file stream: each trigger reads only new batches."""
        return (self.spark.readStream.schema(SILVER_SCHEMA).option("recursiveFileLookup", "true")
                .parquet(f"{self.path('silver', 'bookings')}/batch_id=*/accepted=true"))

    def quarantine(self) -> DataFrame:
        return self._bookings(QUARANTINE_SCHEMA, accepted=False)

    def _bookings(self, schema: StructType, accepted: bool) -> DataFrame:
        """Silver and quarantine lie side by side in each batch's folder, as they are written together."""
        rows = hops.read_batches(self.spark, self.path("silver", "bookings"),
                                 StructType([*schema.fields, StructField("accepted", BooleanType())]))
        return rows.where(F.col("accepted") == accepted).select(*schema.names)

    # silver dimensions -----------------------------------------------------------
    def run_silver_dimension(self, spec: FeedSpec) -> None:
        """Title-case new bronze rows; flights and passengers keep the first row per key.

        The key rule is checked on the rows about to be written; a failure
        aborts the batch and commits nothing.
        """
        stream = self.bronze_stream(spec)
        rules = DIMENSION_RULES[spec.entity]
        columns = [*spec.columns, "_rescued_data"]
        target = self.path("silver", spec.entity)
        checkpoint = self.path("_checkpoints", f"silver_{spec.entity}")
        if spec is AIRPORTS:
            rows = hops.checked(batch_silver.clean_dimension(stream, spec).select(*columns), rules, f"silver {spec.entity}")
            hops.run_available(rows.writeStream.format("parquet").outputMode("append"), checkpoint, target)
            return

        def prepare_batch(batch: DataFrame) -> DataFrame:
            return batch_silver.clean_dimension(keep_first(batch, [spec.key], ARRIVAL_ORDER), spec).select(*columns)

        writer = hops.batch_writer({"rows": lambda b: hops.checked(b, rules, f"silver {spec.entity}")},
                                   {"rows": target}, prepare_batch, (spec.key,))
        hops.run_available(stream.writeStream.foreachBatch(writer), checkpoint)

    def silver_dimension(self, spec: FeedSpec) -> DataFrame:
        schema = StructType([StructField(c, DateType() if c in spec.dates else StringType()) for c in spec.columns]
                            + [StructField("_rescued_data", StringType())])
        return hops.read_batches(self.spark, self.path("silver", spec.entity), schema).select(*schema.names)

    # whole chain -------------------------------------------------------------------
    def refresh(self, entity: str = "bookings") -> None:
        """Run the bronze hop, then the silver hop, of one entity."""
        spec = FEEDS[entity]
        self.run_bronze(spec)
        if spec is BOOKINGS:
            self.run_silver_bookings()
        else:
            self.run_silver_dimension(spec)


ENTITIES = (BOOKINGS, PASSENGERS, FLIGHTS, AIRPORTS)
