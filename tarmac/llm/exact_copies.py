"""Groups of documents with identical texts, found with DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import new_run_dir
from tarmac.sources.tables import materialize


def exact_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are grouped by a 128-bit content hash together with their bytes: the
    hash decides where a text goes, the bytes decide what it equals, so texts
    that share a hash stay apart.  Each task first merges its own copies, so a
    text that fills a third of the table reaches the shuffle once per task.
    Documents then find their group by content hash and SHA-256, without text.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size, kept
    and text_sha256.  A null text counts as empty.  A null doc_id stays only if
    its whole group has none; rows that repeat an id and its text count in
    group_size and share one verdict.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", content_hash(text).alias("mark"), text.alias("text"))
    groups = (
        keyed.groupBy("mark", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("mark", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    groups = materialize(groups, new_run_dir(docs.sparkSession, "exact-copies"))
    members = keyed.select("doc_id", "mark", F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["mark", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
