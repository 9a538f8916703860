"""Parquet tables owned by the pipeline: write, read back, version.

Parquet has no transactional merge, so a table that must be replaced keeps
numbered versions (``v000001``, ``v000002``, ...) and a small ``_CURRENT``
marker naming the committed one.  A version is written completely before the
marker moves, so readers never see a half-written table and a failed write
leaves the previous version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac.session import path_exists, read_text, remove_path, write_text


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return it read back: cuts lineage at a shared table."""
    write_table(df, path, "overwrite", partition_by)
    return df.sparkSession.read.parquet(path)


def empty_table(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Create (or keep) an empty table with ``schema`` at ``path``."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


class VersionedTable:
    """A table at ``root`` whose committed content is one numbered version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[int] = []

    @property
    def _marker(self) -> str:
        return f"{self.root}/_CURRENT"

    def current_version(self) -> int | None:
        text = read_text(self.spark, self._marker)
        return int(text.strip()) if text else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        """The current version; a known ``schema`` saves looking it up in the files."""
        version = self.current_version()
        if version is None:
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.version_path(version))

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and make it current."""
        nxt = (self.current_version() or 0) + 1
        path = self.version_path(nxt)
        write_table(df, path, "overwrite", partition_by)
        write_text(self.spark, self._marker, str(nxt))
        self._written.append(nxt)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_superseded(self) -> None:
        """Remove the versions that this object has written, except the newest one."""
        while len(self._written) > 1:
            remove_path(self.spark, self.version_path(self._written.pop(0)))

    def append(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Add rows to the current version in place (new files only)."""
        version = self.current_version()
        if version is None:
            return self.commit(df, partition_by)
        path = self.version_path(version)
        write_table(df, path, "append", partition_by)
        return self.spark.read.schema(df.schema).parquet(path)
