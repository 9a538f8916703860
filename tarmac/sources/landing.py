"""Landing: copy listed feed files into the landing area, one folder per entity.

The manifest (``landed_files``) lists every delivered file with its entity,
landing time and header line.  Landing writes each listed file's lines under
``<landing>/<entity>/`` in a generic, header-independent layout: the feed's
known columns as a map from name to text, the JSON text of any other columns
exactly as it was delivered, and the file name, line number and landing time.
A file whose header drifts (extra, missing or reordered columns) therefore
lands without any schema change, and the bronze hop decides later which names
are known.  Every listed file also lands a placeholder row, so that a file
without lines is seen by the trigger which reads it.

Landing is one Spark job per call: rows of listed files are kept by a
semi-join with the manifest and the field maps are built with JVM expressions.
A feed can deliver very many small files, so their lines are stored together,
each with its file's name; what is written and listed later grows with the
lines, not with the number of files.  ``named`` gives each file a folder of its own.
``after``/``before`` land only files whose ``landed_at`` falls in that window,
which is how a schedule of arrivals is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, MapType, StringType, StructField, StructType, TimestampType

from tarmac.operators.sizing import broadcast_if_small
from tarmac.session import path_exists
from tarmac.sources.feeds import FEEDS, FeedSpec, read_feed, read_manifest

# The landed layout shared by every entity.
LANDED_SCHEMA = StructType([
    StructField("fields", MapType(StringType(), StringType()), True),
    StructField("rescued", StringType(), True),
    StructField("_source_file", StringType(), True),
    StructField("_line", IntegerType(), True),
    StructField("_ingested_at", TimestampType(), True),
    StructField("placeholder", BooleanType(), True),
    StructField("file", StringType(), True),
])


def entity_dir(landing: str, spec: FeedSpec) -> str:
    return f"{landing.rstrip('/')}/{spec.entity}"


def landed_rows(rows: DataFrame, manifest: DataFrame, spec: FeedSpec) -> DataFrame:
    """Feed rows of the listed files, in the landed layout.

    The field map holds the feed's known columns, null when the file lacked
    them.  Rows are kept only for files listed in ``manifest`` (a semi-join;
    the manifest is broadcast only when its size is checked).
    """
    files = manifest.filter(F.col("entity") == spec.entity).select(F.col("file_name").alias("_source_file"))
    listed = rows.join(broadcast_if_small(files), "_source_file", "left_semi")
    known = F.create_map(*[x for c in spec.columns for x in (F.lit(c), F.col(c))])
    return listed.select(known.alias("fields"), F.col("_rescued_data").alias("rescued"), "_source_file", "_line",
                         "_ingested_at", F.lit(False).alias("placeholder"), F.col("_source_file").alias("file"))


def placeholders(manifest: DataFrame) -> DataFrame:
    """A row in the landed layout for each listed file, so that files without rows are seen too."""
    known = {"_source_file": F.col("file_name"), "file": F.col("file_name"), "_ingested_at": F.col("landed_at"),
             "placeholder": F.lit(True)}
    return manifest.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LANDED_SCHEMA])


def land_files(spark: SparkSession, root: str, landing: str, entity: str, after=None, before=None, named: bool = False) -> int:
    """Land the listed files of ``entity`` with ``after <= landed_at < before``.

    ``named`` must be the same in all calls for a landing area.  Returns the number of manifest entries in the window (metadata only).
    """
    spec = FEEDS[entity]
    manifest, rows = read_manifest(spark, root).filter(F.col("entity") == entity), read_feed(spark, root, spec)
    if after is not None:  # a file's rows carry its landing time, so that only these are read
        manifest = manifest.filter(F.col("landed_at") >= F.lit(after).cast("timestamp"))
        rows = rows.filter(F.col("_ingested_at") >= F.lit(after).cast("timestamp"))
    if before is not None:
        manifest = manifest.filter(F.col("landed_at") < F.lit(before).cast("timestamp"))
        rows = rows.filter(F.col("_ingested_at") < F.lit(before).cast("timestamp"))
    if path_exists(spark, entity_dir(landing, spec)):  # a repeated landing adds nothing
        done = read_landed(spark, landing, spec, placeholders=True).where("placeholder").select(F.col("file").alias("file_name"))
        manifest = manifest.join(done, "file_name", "left_anti")
    landed = landed_rows(rows, manifest, spec).unionByName(placeholders(manifest))
    if named:  # rows are dealt out by file, and a very large file is split between tasks
        landed.hint("rebalance", "file").write.mode("append").partitionBy("file").parquet(entity_dir(landing, spec))
    else:
        landed.hint("rebalance", "_source_file", "_line").write.mode("append").parquet(entity_dir(landing, spec))
    return manifest.count()


def read_landed(spark: SparkSession, landing: str, spec: FeedSpec, placeholders: bool = False) -> DataFrame:
    """Everything landed so far for one entity, as a batch DataFrame."""
    landed = spark.read.schema(LANDED_SCHEMA).parquet(entity_dir(landing, spec))
    return landed if placeholders else landed.filter("not placeholder")


def stream_landed(spark: SparkSession, landing: str, spec: FeedSpec, max_files: int | None = None,
                  placeholders: bool = False) -> DataFrame:
    """Landed files of one entity as a file stream: each trigger reads only new files."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    landed = reader.parquet(entity_dir(landing, spec))
    return landed if placeholders else landed.filter("not placeholder")
