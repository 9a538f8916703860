"""From raw documents to token ids: clean, deduplicate, decontaminate, encode.

``run`` applies the stages of ``STAGES`` in order.  Each takes (session,
documents, folder of the other tables) and returns the documents that it keeps,
with their columns; the last one returns their token ids.  Every stage's result
is written before the next one starts, so a lost executor costs part of a stage
at most.  Documents without an id can't be told apart by the stages that compare
documents, which keep them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.bpe import decode_ids, encode_texts
from tarmac.llm.contamination import contamination
from tarmac.llm.exact_copies import exact_copies
from tarmac.llm.near_copies import near_copies
from tarmac.llm.quality import quality_score, train_quality
from tarmac.llm.queries import GOOD, held_out, vocabulary
from tarmac.session import new_run_dir
from tarmac.sources.feeds import read_table
from tarmac.sources.tables import materialize


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the texts in ``rejected``, which has doc_id and text_sha256.

    Another text under the same doc_id stays.
    """
    gone = rejected.select(F.col("doc_id").alias("gone_id"), "text_sha256").distinct()
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    return docs.join(gone, (docs["doc_id"] == gone["gone_id"]) & (digest == gone["text_sha256"]), "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(quality_score(model) >= GOOD)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one of each repeated row."""
    return without(docs, exact_copies(docs).where("not kept")).dropDuplicates(["doc_id", "text"])


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; texts that share a doc_id are one document."""
    return docs.join(near_copies(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark."""
    return without(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    tokens = vocabulary()
    return decode_ids(encode_texts(docs, tokens), tokens)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("decontamination", uncontaminated_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/stage-{i}")
    return docs
