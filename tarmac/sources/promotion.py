"""Rescued fields that become columns of a stored table.

Files bring fields that a table's schema doesn't know; they wait as members of the
JSON object in ``_rescued_data``.  Promoting a field gives it a column, for rows
stored earlier as well as for those that come later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.feeds import FeedSpec
from tarmac.sources.schema import RESCUED
from tarmac.sources.tables import VersionedTable


def promote_fields(rows: DataFrame, fields: list[str]) -> DataFrame:
    """``rows`` with a column for each of ``fields``, in front of ``_rescued_data``.

    A field's column holds the string that ``_rescued_data`` has under exactly that
    name, and the object keeps its other members in their order.  A value that
    isn't a string stays there too, as does all text that is no JSON object.  Rows
    that have the columns already keep what stands in them.
    """
    # as the only element of an array, an object with any text around it is malformed
    wrapped = F.from_json(F.concat(F.lit("["), RESCUED, F.lit("]")), "array<map<string,variant>>", {"allowSingleQuotes": "false"})
    found = F.when(F.size(wrapped) == 1, wrapped[0])
    moves = lambda name, value: name.isin(fields) & F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))
    moved, rest = F.map_filter("members", moves), F.map_filter("members", lambda name, value: ~moves(name, value))
    split = rows.withColumn("members", found).withColumns({"moved": moved, "rest": rest})
    columns = [c for c in rows.columns if c not in fields]
    place = columns.index(RESCUED)
    value = {f: F.try_variant_get(F.col("moved")[f], "$", "string") for f in fields}
    new = [(F.coalesce(f, value[f]) if f in rows.columns else value[f]).alias(f) for f in fields]
    left = F.when(F.size("rest") > 0, F.to_json("rest", {"ignoreNullFields": "false"}))
    rescued = F.when(F.size("moved") > 0, left).otherwise(F.col(RESCUED)).alias(RESCUED)
    return split.select(*columns[:place], *new, rescued, *columns[place + 1:])


class GrowingTable:
    """A bronze table whose schema grows by the fields that are promoted.

    The stored table's own columns say which fields have been promoted, so the
    schema and the rows change in one step.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: FeedSpec):
        self.table, self.spec = VersionedTable(spark, folder), spec

    def read(self) -> DataFrame | None:
        return self.table.read()

    def fields(self) -> list[str]:
        """The fields promoted so far."""
        stored = self.read()
        return [] if stored is None else [c for c in stored.columns[:stored.columns.index(RESCUED)] if c not in self.spec.columns]

    def append(self, rows: DataFrame) -> None:
        """Add bronze rows; fields promoted earlier go straight to their columns."""
        fields = self.fields()
        self.table.append(promote_fields(rows, fields) if fields else rows)

    def promote(self, *fields: str) -> None:
        """Give each field a column and rewrite the stored rows, unless all have one."""
        known = self.fields()
        if not set(fields) <= set(known):
            self.table.commit(promote_fields(self.read(), known + [f for f in fields if f not in known]))
            self.table.drop_superseded()
