"""Feed specifications and readers for the four raw feeds.

A feed table holds one row per CSV line as the ingest layer received it: the
business fields as text, then ``_rescued_data`` (JSON of fields beyond the
pinned schema), ``_source_file``, ``_line`` and ``_ingested_at``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Arrival order of raw rows: landing time, then file, then line in the file.
ARRIVAL_ORDER = ("_ingested_at", "_source_file", "_line")
# The four columns every feed table ends with.
META_COLUMNS = ("_rescued_data", "_source_file", "_line", "_ingested_at")


@dataclass(frozen=True)
class FeedSpec:
    """What the pipeline knows about one feed."""

    entity: str  # entity name in the landing manifest
    table: str  # raw feed table name
    key: str  # business key column
    columns: tuple[str, ...]  # business columns in pinned order (key first)
    title_cased: tuple[str, ...] = ()  # columns cleaned by title case
    dates: tuple[str, ...] = ()  # columns parsed as ISO dates
    folder: str = ""  # landing folder under the landing root
    dimension: str = ""  # dimension label in reports
    sk: str = ""  # surrogate key column of the published dimension
    dim_order: tuple[str, ...] = field(default_factory=tuple)  # published column order

    @property
    def tracked(self) -> tuple[str, ...]:
        """Columns whose change opens a new version: every non-key column."""
        return tuple(c for c in self.columns if c != self.key)


BOOKINGS = FeedSpec(
    entity="bookings",
    table="booking_rows",
    key="booking_id",
    columns=("booking_id", "passenger_id", "flight_id", "airport_id", "amount", "booking_date"),
    folder="bookings",
)

PASSENGERS = FeedSpec(
    entity="passengers",
    table="passenger_rows",
    key="passenger_id",
    columns=("passenger_id", "name", "gender", "nationality"),
    title_cased=("name", "gender", "nationality"),
    folder="passengers_scd",
    dimension="passengers",
    sk="passenger_sk",
    dim_order=("passenger_sk", "passenger_id", "name", "nationality", "gender", "valid_from", "valid_to"),
)

FLIGHTS = FeedSpec(
    entity="flights",
    table="flight_rows",
    key="flight_id",
    columns=("flight_id", "airline", "origin", "destination", "flight_date"),
    title_cased=("airline", "origin", "destination"),
    dates=("flight_date",),
    folder="flights_scd",
    dimension="flights",
    sk="flight_sk",
    dim_order=(
        "flight_sk", "flight_id", "airline", "origin", "destination", "flight_date",
        "valid_from", "valid_to",
    ),
)

AIRPORTS = FeedSpec(
    entity="airports",
    table="airport_rows",
    key="airport_id",
    columns=("airport_id", "airport_name", "city", "country"),
    title_cased=("airport_name", "city", "country"),
    folder="airports",
    dimension="airports",
    sk="airport_sk",
    dim_order=("airport_sk", "airport_id", "airport_name", "city", "country", "valid_from", "valid_to"),
)

FEEDS: dict[str, FeedSpec] = {f.entity: f for f in (BOOKINGS, PASSENGERS, FLIGHTS, AIRPORTS)}
DIMENSIONS: tuple[FeedSpec, ...] = (PASSENGERS, FLIGHTS, AIRPORTS)
MANIFEST_TABLE = "landed_files"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the given Parquet tables under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """The raw rows of a feed, all columns, as a batch DataFrame."""
    return read_table(spark, root, spec.table)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The landing manifest: file_name, entity, landed_at, header."""
    return read_table(spark, root, MANIFEST_TABLE)
