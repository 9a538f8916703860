"""Structured Streaming hops: landed files -> bronze -> silver.

Each hop is its own streaming query with its own checkpoint, run with an
``availableNow`` trigger: it takes everything that arrived since its last
run and stops, so a scheduler can rerun it at any time.  The bronze hop
finishes before the silver hop starts.

* Bronze appends every landed row unchanged, aligned by name to the pinned
  schema; fields outside it are kept as JSON in ``_rescued_data``.
* Silver keeps the first row ever seen per key: the earliest of a micro-batch
  in arrival order, if no earlier batch has written its key.  The stored tables
  are what the hop knows of earlier batches, so first-wins survives restarts
  and needs no second copy of every row in a state store.
* Sinks are written from ``foreachBatch`` into one folder per batch id,
  so a batch that is retried after a failure is written exactly once.  A
  folder that is already complete stays as it is: new file names would reach
  a stream that reads the table a second time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from tarmac.functions import fail_fast
from tarmac.operators.asof import is_small
from tarmac.operators.sizing import DEFAULT_MAX_ROWS
from tarmac.session import path_exists
from tarmac.session import prepare as prepare_session
from tarmac.sources.feeds import FeedSpec
from tarmac.sources.landing import stream_landed
from tarmac.sources.schema import RESCUED
from tarmac.sources.tables import write_table

META = ("_source_file", "_line", "_ingested_at")
CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def align_to_schema(landed: DataFrame, spec: FeedSpec, pinned: Sequence[str]) -> DataFrame:
    """Landed rows as bronze rows: pinned columns by name, the rest rescued as JSON.

    A pinned column the file lacks is null.  When the feed's known columns are
    pinned, the text of all other columns passes into ``_rescued_data`` as it
    was delivered, well-formed or not.  Under another schema it is rebuilt: the
    columns outside the schema in header order, null values left out, and null
    when there are none; text that is no JSON object still passes unchanged.
    """
    names = list(pinned)
    rescued = F.col("rescued")
    if set(names) != set(spec.columns):
        extra = F.from_json("rescued", MapType(StringType(), StringType()))
        landed = landed.withColumns({
            "fields": F.when(extra.isNull(), F.col("fields")).otherwise(F.map_concat("fields", extra)),
            "unread": F.when(extra.isNull(), rescued),
        })
        extras = F.map_filter("fields", lambda k, v: ~k.isin(names) & v.isNotNull())
        rescued = F.coalesce("unread", F.when(F.size(extras) > 0, F.to_json(extras)))
    return landed.select(*[F.col("fields")[c].alias(c) for c in names], rescued.alias(RESCUED), *META)


def run_available(query_builder, checkpoint: str, target: str | None = None):
    """Start an ``availableNow`` query and wait until it has taken all input."""
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(target) if target else writer.start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
    return query


def bronze_hop(spark: SparkSession, landing: str, spec: FeedSpec, pinned: Sequence[str], target: str,
               checkpoint: str) -> None:
    """Append newly landed rows of one feed to its bronze table."""
    rows = align_to_schema(stream_landed(spark, landing, spec), spec, pinned)
    run_available(rows.writeStream.format("parquet").outputMode("append"), checkpoint, target)


def written_keys(spark: SparkSession, roots: Sequence[str], schema: StructType, batch_id: int) -> DataFrame | None:
    """The columns of ``schema`` in all rows that batches before ``batch_id`` wrote under ``roots``; None without any."""
    columns = StructType([*schema.fields, StructField("batch_id", LongType())])
    found = [spark.read.schema(columns).parquet(root) for root in roots if path_exists(spark, root)]
    return reduce(DataFrame.unionByName, found).where(F.col("batch_id") < batch_id).drop("batch_id") if found else None


def unseen(rows: DataFrame, known: DataFrame, key: str, null_identity: Sequence[str] = ()) -> DataFrame:
    """The rows whose key isn't in ``known``; those without a key are told apart by ``null_identity``.

    ``rows`` are read more than once, so pass persisted ones.  A few rows don't
    shuffle all known keys.
    """
    same = F.struct(key, *[F.when(F.col(key).isNull(), F.col(c)).alias(c) for c in null_identity])
    rows, known = rows.withColumn("__same", same), known.select(same.alias("__same"))
    if is_small(rows, DEFAULT_MAX_ROWS):
        known = known.join(F.broadcast(rows.select("__same")), "__same", "left_semi")
    return rows.join(known, "__same", "left_anti").drop("__same")


def batch_writer(outputs: Mapping[str, Callable[[DataFrame], DataFrame]], roots: Mapping[str, str],
                 prepare: Callable[[DataFrame], DataFrame], first_by: Sequence[str] = (), partition_by: str | None = None):
    """A ``foreachBatch`` function writing several outputs, one folder per batch id.

    ``outputs`` maps an output name to a function of the prepared batch;
    each result is written to ``<root>/batch_id=<id>``.  A replayed batch
    replaces an attempt that was cut short and skips a complete one.  A
    prepared batch that is read more than once is persisted for the duration of
    the call and released after.
    ``first_by`` names a key, then columns that tell rows without one apart: rows
    whose key an earlier batch has written to any of the outputs are left out.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = prepare_session(batch.sparkSession)
        spark.conf.set(CONCURRENT_WRITERS, "2")  # of the stream only; saves sorting rows by their partition
        rows = prepared = prepare(batch)
        known = written_keys(spark, list(roots.values()), prepared.select(*first_by).schema, batch_id) if first_by else None
        if known is not None or len(outputs) > 1:
            prepared.persist()
        try:
            if known is not None:
                rows = unseen(prepared, known, first_by[0], first_by[1:])
            for name, fn in outputs.items():
                folder = f"{roots[name]}/batch_id={batch_id}"
                if not path_exists(spark, f"{folder}/_SUCCESS"):
                    write_table(fn(rows), folder, partition_by=[partition_by] if partition_by else None)
        finally:
            prepared.unpersist()
    return write


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batch folders written by :func:`batch_writer` under ``root``."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def checked(df: DataFrame, rules: Mapping[str, str], table: str) -> DataFrame:
    """Rows that must all pass ``rules``; any failure aborts the batch's write."""
    return fail_fast(df, rules, table)
