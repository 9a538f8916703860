"""A ledger of booking amounts by month, posted as bookings and their changes stream in.

Entries are only ever appended: a change of month or amount takes back the old
amount and posts the new one.  So a booking's last entry is its standing, the
month and amount that the ledger shows for it, and a restarted stream goes on
from there.  A booking whose own row was refused has an entry 0 without an
amount, which keeps its later rows out and isn't part of the ledger.

Each batch is posted by one join and one window on the booking id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import BOOKING_RULES, all_pass, to_money
from tarmac.operators.sizing import broadcast_if_small
from tarmac.plans import silver
from tarmac.session import path_exists
from tarmac.sources.feeds import ARRIVAL_ORDER
from tarmac.sources.tables import write_table
from tarmac.streaming.hops import read_batches, run_available

ARRIVALS = """booking_id string, is_change boolean, valid boolean, booking_month date, amount decimal(10,2),
    arrived_at timestamp, file string, line int"""
ENTRIES = "booking_id string, entry_no int, posted_at timestamp, booking_month date, amount decimal(10,2)"
ENTRY_COLUMNS = ("booking_id", "entry_no", "posted_at", "booking_month", "amount")


def arrivals(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Raw booking rows and raw changes in one layout, without rows that can't touch the ledger."""
    def typed(rows: DataFrame, is_change: bool) -> DataFrame:
        rows = silver.type_bookings(silver.drop_blank(rows)).where("booking_id is not null")
        valid = all_pass(BOOKING_RULES)
        return rows.select("booking_id", F.lit(is_change).alias("is_change"), valid.alias("valid"),
                           F.trunc("booking_date", "month").alias("booking_month"),
                           F.when(valid, to_money("amount")).cast("decimal(10,2)").alias("amount"),
                           *[F.col(c).alias(name) for c, name in zip(ARRIVAL_ORDER, ("arrived_at", "file", "line"))])

    return typed(bookings, False).unionByName(typed(changes, True).where("valid"))


def standings(entries: DataFrame) -> DataFrame:
    """The last entry of every booking: booking_id, last_no, last_month, last_amount."""
    return entries.groupBy("booking_id").agg(
        F.max("entry_no").alias("last_no"), F.max_by("booking_month", "entry_no").alias("last_month"),
        F.max_by("amount", "entry_no").alias("last_amount"))


def post(arrived: DataFrame, standing: DataFrame) -> DataFrame:
    """The entries that newly arrived rows cause, given the :func:`standings` of their bookings.

    Of the booking's own rows only one that comes before all others counts, and only
    if it is accepted; after that, changes alone move the booking.
    """
    in_order = Window.partitionBy("booking_id").orderBy("arrived_at", "is_change", "file", "line")
    first = F.col("last_no").isNull() & (F.row_number().over(in_order) == 1)
    rows = arrived.join(standing, "booking_id", "left").withColumn("first", first).where("is_change or first")
    before = F.coalesce(F.lag(F.struct("booking_month", "amount")).over(in_order),
                        F.struct(F.col("last_month").alias("booking_month"), F.col("last_amount").alias("amount")))
    now = F.struct("booking_month", "amount")
    taken_back = F.struct(F.col("before.booking_month").alias("booking_month"),
                          (-F.col("before.amount")).cast("decimal(10,2)").alias("amount"))
    rows = rows.withColumn("before", before).withColumn(
        "posted", F.when(F.col("before.amount").isNull(), F.array(now)).when(~now.eqNullSafe(F.col("before")), F.array(taken_back, now)))
    rows = rows.where("posted is not null")
    number = F.coalesce("last_no", F.lit(0)) + F.sum(F.when(F.col("valid"), F.size("posted")).otherwise(0)).over(in_order)
    return rows.withColumn("number", number).select("*", F.posexplode("posted").alias("at", "entry")).select(
        "booking_id", (F.col("number") - F.size("posted") + F.col("at") + 1).cast("int").alias("entry_no"),
        F.col("arrived_at").alias("posted_at"), "entry.booking_month", "entry.amount")


class Ledger:
    """The ledger under ``folder``, with the rows that have arrived for it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def land(self, rows: DataFrame, window: str) -> None:
        """Store the :func:`arrivals` of a window of time; windows are posted in the order of their calls."""
        write_table(rows, f"{self.folder}/arrivals/{window}")

    def run(self) -> None:
        """Post everything that has landed since the last call."""
        stream = self.spark.readStream.schema(ARRIVALS).option("recursiveFileLookup", True).parquet(f"{self.folder}/arrivals")
        run_available(stream.writeStream.foreachBatch(self._append), f"{self.folder}/_checkpoint")

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        """Append a batch's entries; a batch that is repeated after a failure is posted once."""
        target = f"{self.folder}/entries/batch_id={batch_id}"
        if path_exists(batch.sparkSession, f"{target}/_SUCCESS"):
            return
        entries = self._stored(batch.sparkSession)
        if "batch_id" in entries.columns:  # what a first attempt at this batch has left doesn't count
            entries = entries.where(F.col("batch_id") < batch_id)
        met = entries.join(broadcast_if_small(batch.select("booking_id")), "booking_id", "left_semi")
        write_table(post(batch, standings(met)), target)

    def _stored(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.folder}/entries", ENTRIES)

    def read(self) -> DataFrame:
        return self._stored(self.spark).where("entry_no > 0").select(*ENTRY_COLUMNS)
