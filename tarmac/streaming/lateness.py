"""Counts per day on a stream, with a bound on how late a row may be.

Files count in the order in which they landed.  A file's watermark is the latest
date in all files before it, less the days a row may be late; rows dated before it
are dropped.  A day stays in state until the watermark has passed it.  Its count
is final then and leaves the state, which so holds a few days, however long the stream
runs.  How files are grouped into micro-batches makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.ordered import previous_max
from tarmac.session import path_exists
from tarmac.streaming.hops import run_available

COUNTS = "booking_date date, bookings long, dropped long"


def open_days(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """The state after a micro-batch: days that can still get rows, with their counts so far."""
    folder = f"{table}/batch_id={batch_id}/open=true"
    return spark.read.schema(COUNTS).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], COUNTS)


def count_days(stream: DataFrame, table: str, checkpoint: str, lateness_days: int) -> None:
    """Count the stream's new rows per ``booking_date`` into ``table``, from where the last call stopped.

    The stream has ``booking_date``, ``_source_file`` and ``_ingested_at``; undated rows aren't counted.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{table}/batch_id={batch_id}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return
        state = open_days(spark, table, batch_id - 1)
        latest = state.agg(F.max("booking_date")).first()[0]  # always an open day
        files = batch.where("booking_date is not null").groupBy("_ingested_at", "_source_file", "booking_date").count().persist()
        try:
            per_file = files.groupBy("_ingested_at", "_source_file").agg(F.max("booking_date").alias("newest"))
            ordered = previous_max(per_file, "newest", ["_ingested_at", "_source_file"], F.to_date("_ingested_at"))
            marks = ordered.select("_source_file", "_ingested_at", F.date_sub(F.greatest("previous_max", F.lit(latest).cast("date")), lateness_days).alias("mark"))
            late = F.coalesce(F.col("booking_date") < F.col("mark"), F.lit(False))
            judged = files.join(marks, ["_source_file", "_ingested_at"]).select(
                "booking_date", F.when(~late, F.col("count")).otherwise(0).alias("bookings"), F.when(late, F.col("count")).otherwise(0).alias("dropped"))
            counts = judged.unionByName(state).groupBy("booking_date").agg(F.sum("bookings").alias("bookings"), F.sum("dropped").alias("dropped"))
            newest = max(filter(None, [latest, files.agg(F.max("booking_date")).first()[0]]), default=None)
            still_open = F.col("booking_date") >= F.date_sub(F.lit(newest).cast("date"), lateness_days)
            counts.withColumn("open", still_open).write.mode("overwrite").partitionBy("open").parquet(folder)
        finally:
            files.unpersist()

    run_available(stream.writeStream.foreachBatch(count), checkpoint)


def day_counts(spark: SparkSession, table: str) -> DataFrame:
    """``booking_date``, ``bookings`` and ``dropped``: finished days and the open ones as they stand."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], COUNTS)
    counts = spark.read.schema(COUNTS + ", batch_id int, open string").parquet(table)
    last = counts.agg(F.max("batch_id")).first()[0]
    known = counts.where((F.col("open") == "false") | (F.col("batch_id") == last))
    return known.groupBy("booking_date").agg(F.sum("bookings").alias("bookings"), F.sum("dropped").alias("dropped"))
