"""The operators applied to whole tables: one function of (session, folder) each."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.alignment import alignment
from tarmac.llm.bpe import Vocabulary, decode_ids, encode_texts
from tarmac.llm.contamination import contamination
from tarmac.llm.exact_copies import exact_copies
from tarmac.llm.filter_audit import filter_audit
from tarmac.llm.near_copies import near_copies
from tarmac.llm.pseudonyms import pseudonymise
from tarmac.llm.quality import QualityModel, quality_score, train_quality
from tarmac.llm.repeated_passages import repeated_passages
from tarmac.llm.token_counts import load_pieces, token_counts
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.llm.toxicity import toxicity_score, train_toxicity
from tarmac.llm.url_filter import filter_urls, host_and_path
from tarmac.session import new_run_dir
from tarmac.sources.feeds import read_table

# Hosts and paths that are blocked or allowed whatever the URL looks like.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Parts of host names that mark a URL as unwanted when the trees learn.
UNWANTED = ("ads?", "adult", "bets?", "casino", "clickbait", "escort", "gambling", "loans?", "pills?", "poker", "porn", "sex", "slots?", "spam", "viagra", "xxx")
GOOD = 0.7  # the score from which a text counts as good


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one of its group of equal texts that stays."""
    return exact_copies(read_table(spark, root, "documents"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with what is left once passages of earlier documents are cut out."""
    cut = repeated_passages(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")


def vocabulary(folder: str | None = None) -> Vocabulary:
    """The byte-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded back, with digests of both."""
    tokens = vocabulary()
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents"), tokens), tokens)
    digits = F.replace(F.btrim(F.col("ids").cast("string"), F.lit("[]")), F.lit(" "))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(digits, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus to token files and report what they hold of each document."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), vocabulary(), path)
    docs = read_token_files(spark, path)
    return docs.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one to keep."""
    return near_copies(read_table(spark, root, "documents"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the benchmark items it holds and how much of it they cover."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "items")


def held_out() -> Column:
    """The quarter of documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_quality_model(spark: SparkSession, root: str) -> QualityModel:
    """The quality classifier, trained on labelled documents that aren't held out."""
    return train_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels").where(~held_out()))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its quality score and verdict."""
    model = document_quality_model(spark, root)
    scored = read_table(spark, root, "documents").select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def labelled_urls(spark: SparkSession, root: str) -> DataFrame:
    """The URLs of all pages, ``blocked`` where a part of the host's name is a word that unwanted sites use."""
    host, _ = host_and_path(F.col("url"))
    return read_table(spark, root, "pages").select("url", host.rlike(rf"(^|[.-])({'|'.join(UNWANTED)})([.-]|$)").cast("int").alias("blocked"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with the verdict on its URL."""
    return filter_urls(read_table(spark, root, "pages"), URL_RULES, labelled_urls(spark, root))


def document_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal values replaced under the secret key that PSEUDONYM_KEY holds.

    Without it, a new key is drawn, so pseudonyms differ from one run to the next.
    """
    return pseudonymise(read_table(spark, root, "documents"), os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its length in words and tokens."""
    return token_counts(read_table(spark, root, "documents"), load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its toxicity score and verdict; a fifth of the documents is held out from training."""
    docs, held = read_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, read_table(spark, root, "labels").where(~held))
    scored = docs.select("doc_id", held.alias("held_out"), toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source, whatever their order."""
    return filter_audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"), new_run_dir(spark, "filter-audit"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return alignment(read_table(spark, root, "documents"), vocabulary(), model, new_run_dir(spark, "alignment"))
