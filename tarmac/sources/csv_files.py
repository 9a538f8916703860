"""CSV files read whole: records, fields placed by each file's own header, and the bronze load.

Files of one feed differ in column order, extra columns and line ends, so a
single schema can't read them.  Each file is one row (``file_name``,
``landed_at``, ``content``); its text is cut into records with two regular
expressions, and every field is looked up by the position that its name has in
the file's header.  All of it is built-in column functions.

The rules: records end in LF or CRLF; a field in double quotes may hold commas,
line breaks and doubled quotes; a backslash is plain text; white space stays.
Behind a quote that is never closed, the rest of that line and possibly of the
file is lost, as nobody can tell where its field ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.sizing import broadcast_if_small
from tarmac.session import read_text, write_text
from tarmac.sources.feeds import FeedSpec
from tarmac.sources.tables import materialize, write_table

# Possessive groups, which Java matches in a loop: others recurse and overflow on long texts.
RECORD = r'(?:[^"\n]++|"[^"]*+")*+\n|(?:[^"\n]++|"[^"]*+")++\z'
FIELD = r',((?:[^",]++|"[^"]*+")*+)'


def split_records(content: Column) -> Column:
    """The records of a file's text without their line ends, as an array; an empty line is an empty record."""
    found = F.regexp_extract_all(content, F.lit(RECORD), F.lit(0))
    return F.transform(found, lambda x: F.regexp_replace(x, r"\r?\n\z", ""))


def split_fields(record: Column) -> Column:
    """The fields of one record, unquoted; null where a field is empty."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))

    def plain(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"')
        text = F.when(quoted, F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x)
        return F.nullif(text, F.lit(""))

    return F.transform(found, plain)


def _quoted(x: Column) -> Column:
    """A text as a JSON string."""
    return F.regexp_extract(F.to_json(F.array(x)), r"(?s)^\[(.*)\]$", 1)


def other_fields(names: Column, fields: Column, known: tuple[str, ...]) -> Column:
    """JSON object of the fields whose names aren't in ``known``, in header order; null without any."""
    pairs = F.filter(F.arrays_zip(names.alias("name"), fields.alias("value")),
                     lambda x: x["name"].isNotNull() & x["value"].isNotNull() & ~x["name"].isin(*known))
    members = F.transform(pairs, lambda x: F.concat(_quoted(x["name"]), F.lit(":"), _quoted(x["value"])))
    return F.when(F.size(members) > 0, F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")))


def csv_rows(files: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per record of each file, in the layout of the feed's bronze table.

    ``files`` has ``file_name``, ``landed_at`` and ``content``, and may be a
    stream.  A known column that the file lacks is null, as is an empty field;
    the other columns go to ``_rescued_data``.  A file without records, or
    without any text, gives no row.
    """
    records = files.select("file_name", "landed_at", split_records(F.col("content")).alias("records"))
    # what each record needs of its file is found before records become rows, so that no row carries the whole file
    headed = records.select("file_name", "landed_at", split_fields(F.get("records", F.lit(0))).alias("names"),
                            F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0))).alias("records"))
    single = headed.select("file_name", "landed_at", "names", F.explode("records").alias("record"))
    placed = single.select("file_name", "landed_at", "names", split_fields(F.col("record")).alias("fields"))
    return placed.select(
        *[F.get("fields", F.array_position("names", c).cast("int") - 1).alias(c) for c in spec.columns],
        other_fields(F.col("names"), F.col("fields"), spec.columns).alias("_rescued_data"),
        F.col("file_name").alias("_source_file"), F.col("landed_at").alias("_ingested_at"))


def read_csv_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """The CSV files under ``folder``, one row per file, for :func:`csv_rows`; as a stream, each file once."""
    reader = spark.readStream if stream else spark.read
    files = reader.format("text").option("wholetext", True).option("pathGlobFilter", "*.csv").option(
        "recursiveFileLookup", True).load(folder)
    return files.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("content"))


def load_csv_files(files: DataFrame, table: str, spec: FeedSpec) -> DataFrame:
    """Append the files that the bronze table at ``table`` doesn't hold yet, and return the table.

    Each load lists its files first, then writes their rows, and counts once its
    number stands in ``_LOADS``.  A load that was cut short is written anew by
    the next one.
    """
    spark = files.sparkSession
    load = int(read_text(spark, f"{table}/_LOADS") or 0)
    names = files.select("file_name")
    if load:
        names = names.join(spark.read.parquet(f"{table}/files").where(F.col("load") < load), "file_name", "left_anti")
    new = materialize(names, f"{table}/files/load={load}")
    if load == 0 or not new.isEmpty():
        rows = csv_rows(files.join(broadcast_if_small(new), "file_name", "left_semi"), spec)
        write_table(rows, f"{table}/rows/load={load}")
        load += 1
        write_text(spark, f"{table}/_LOADS", str(load))
    return spark.read.parquet(f"{table}/rows").where(F.col("load") < load).drop("load")
