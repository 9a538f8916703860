"""Pinned feed schemas and header drift.

A feed's schema is inferred once, from the header of its earliest landed
file (ties: smallest file name): every column is text, in header order, plus
``_rescued_data``.  The schema is stored as JSON outside the feed folder and
reused for every later file, whatever its header says; later files are
aligned to it by name (see the bronze hop).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarmac.operators.sizing import broadcast_if_small
from tarmac.session import read_text, write_text
from tarmac.sources.feeds import read_manifest

RESCUED = "_rescued_data"


def first_headers(manifest: DataFrame) -> DataFrame:
    """entity, pinned header (array of names) from each entity's earliest file."""
    first = manifest.groupBy("entity").agg(
        F.min_by("header", F.struct("landed_at", "file_name")).alias("header"))
    return first.select("entity", F.split("header", ",").alias("pinned"))


def schema_from_names(names: list[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names] + [StructField(RESCUED, StringType(), True)])


def pin_schema(spark: SparkSession, root: str, entity: str, location: str) -> StructType:
    """The entity's pinned schema: read from ``location`` if stored, else inferred and stored."""
    path = f"{location.rstrip('/')}/{entity}.schema.json"
    stored = read_text(spark, path)
    if stored:
        return StructType.fromJson(json.loads(stored))
    manifest = read_manifest(spark, root).filter(F.col("entity") == entity)
    rows = first_headers(manifest).collect()
    if not rows:
        raise ValueError(f"no landed file for entity {entity!r}")
    schema = schema_from_names(list(rows[0]["pinned"]))
    write_text(spark, path, schema.json())
    return schema


def pinned_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if f.name != RESCUED]


def stored_schemas(spark: SparkSession, location: str) -> DataFrame:
    """entity, position, column_name, data_type of every schema that :func:`pin_schema` stored at ``location``."""
    entity = F.regexp_extract(F.input_file_name(), r"([^/]+)\.schema\.json$", 1)
    columns = spark.read.schema("fields array<struct<name: string, type: string>>").json(f"{location.rstrip('/')}/*.schema.json")
    columns = columns.select(entity.alias("entity"), F.posexplode("fields").alias("at", "field"))
    return columns.select("entity", (F.col("at") + 1).cast("int").alias("position"), F.col("field.name").alias("column_name"),
                          F.col("field.type").alias("data_type"))


def drift(manifest: DataFrame) -> DataFrame:
    """Files whose header differs from their entity's pinned header.

    The pinned headers (one per entity, broadcast after a size check) are
    joined back to the manifest; the comparison is exact (case and spaces
    matter).
    """
    pinned = first_headers(manifest)
    files = manifest.select("file_name", "entity", F.split("header", ",").alias("names"))
    joined = files.join(broadcast_if_small(pinned), "entity")
    out = joined.filter(F.col("names") != F.col("pinned")).select(
        "file_name", "entity",
        F.array_sort(F.array_except("pinned", "names")).alias("missing_columns"),
        F.array_sort(F.array_except("names", "pinned")).alias("extra_columns"),
    )
    return out.withColumn("reordered", (F.size("missing_columns") == 0) & (F.size("extra_columns") == 0))


def read_pinned(spark: SparkSession, path: str, location: str) -> DataFrame:
    """A Parquet table with the schema it had when it was first read; that is stored at ``location``."""
    stored = read_text(spark, location)
    if stored:
        return spark.read.schema(StructType.fromJson(json.loads(stored))).parquet(path)
    rows = spark.read.parquet(path)
    write_text(spark, location, rows.schema.json())
    return rows
