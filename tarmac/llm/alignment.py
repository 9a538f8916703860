"""How the tokens of two tokenizers correspond, text by text and over the whole corpus.

Both tokenizers cut the same bytes.  Tokens are *linked* where their byte ranges
overlap; places where tokens of both end cut a text into *groups*.  Most groups
hold one token of each, with the same bytes.  How many documents hold such a pair
is counted in a vector with one place per token; only the other pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.bpe import Vocabulary
from tarmac.llm.token_files import encoder
from tarmac.llm.words import blocks
from tarmac.sources.tables import materialize

HELD_PAIRS = 4_000_000  # pairs that a task collects before it counts them


def piece_bytes(model: bytes) -> list[bytes]:
    """The bytes that each id of a SentencePiece vocabulary stands for."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [bytes([int(x[3:5], 16)]) if pieces.is_byte(i) else x.replace("▁", " ").encode()
            for i in range(pieces.get_piece_size()) for x in [pieces.id_to_piece(i)]]


def same_bytes(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """For each id of A, the first id of B with the same bytes, or -1."""
    place: dict[bytes, int] = {}
    for i, token in enumerate(b):
        place.setdefault(token, i)
    return np.array([place.get(token, -1) for token in a], np.int64)


class Tokens:
    """The tokens of one tokenizer: lengths, and their ids as text with the mark that follows."""

    def __init__(self, tokens: list[bytes], last: str):
        self.lengths = np.array(list(map(len, tokens)), np.int64)
        self.marked = np.array([[f"{i}{end}".encode() for i in range(len(tokens))] for end in (",", last)], object)


def align(ids_a: np.ndarray, ids_b: np.ndarray, a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Link the tokens of the same bytes.

    Returns, for each link in order, where its overlap ends, the places of its two
    tokens, and 3 if both end there.
    """
    ends_a, ends_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
    marks = np.zeros((ends_a[-1] if len(ends_a) else 0) + 1, np.uint8)
    marks[ends_a] = 1
    marks[ends_b] |= 2
    at = np.flatnonzero(marks)  # overlaps and places where a token ends correspond one to one
    kind = marks[at].astype(np.int64)
    return at, np.cumsum(kind & 1) - (kind & 1), np.cumsum(kind >> 1) - (kind >> 1), kind


def groups_text(ids_a: np.ndarray, ids_b: np.ndarray, a: Tokens, b: Tokens, kind: np.ndarray) -> np.ndarray:
    """The ids group by group, those of A before those of B, as pieces of text in order."""
    whole = kind == 3
    done_a, done_b = np.cumsum(kind & 1), np.cumsum(kind >> 1)
    group = np.cumsum(whole) - whole
    upto_a, upto_b = done_a[whole], np.concatenate([[0], done_b[whole]])
    out = np.empty(len(ids_a) + len(ids_b), object)
    ends_a, ends_b = (kind & 1) > 0, kind > 1
    out[np.arange(len(ids_a)) + upto_b[group[ends_a]]] = a.marked[whole[ends_a].astype(int), ids_a]
    out[np.arange(len(ids_b)) + upto_a[group[ends_b]]] = b.marked[whole[ends_b].astype(int), ids_b]
    return out


LINKS_SCHEMA = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, links binary"


def link_texts(docs: DataFrame, vocabulary: Vocabulary, model: bytes) -> DataFrame:
    """Encode each text with both tokenizers and link their tokens.

    ``pairs`` holds the distinct linked pairs of ids (A << 32 | B), ``links`` how often each occurs.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))  # two vocabulary files, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, proto = shared.value
        encode, pieces = encoder(known, special=False), sentencepiece.SentencePieceProcessor(model_proto=proto)
        tokens_a, tokens_b = np.array(known.tokens, object), np.array(piece_bytes(proto), object)
        a, b = Tokens(known.tokens, "|"), Tokens(list(tokens_b), ";")
        row = TaskContext.get().partitionId() << 40
        for block in blocks(batches, "text"):
            n = len(block)
            texts, found_a, found_b = block["text"].to_pylist(), [], []
            for text, ids in zip(texts, pieces.encode([x or "" for x in texts], num_threads=1)):
                whole = (" " + text).encode() if text else b""
                ids_a, ids_b = encode(" " + text) if text else [], np.array(ids, np.int64)
                same = text and b"".join(tokens_b[ids_b]) == whole and b"".join(tokens_a[ids_a]) == whole
                found_a.append(np.asarray(ids_a, np.int64) if same else np.zeros(0, np.int64))
                found_b.append(ids_b if same else np.zeros(0, np.int64))
            n_a, n_b = (np.array(list(map(len, x)), np.int64) for x in (found_a, found_b))
            ids_a, ids_b = np.concatenate(found_a), np.concatenate(found_b)
            _, at_a, at_b, kind = align(ids_a, ids_b, a, b)
            owner = np.repeat(np.arange(n), n_a)[at_a]
            keys, counts = np.unique(owner << 32 | ids_a[at_a] << 16 | ids_b[at_b], return_counts=True)
            pairs = (keys >> 16 & 0xFFFF) << 32 | keys & 0xFFFF
            cuts = np.searchsorted(keys >> 32, np.arange(n + 1))
            text, ends = groups_text(ids_a, ids_b, a, b, kind), np.cumsum(np.concatenate([[0], n_a + n_b]))
            digests = [sha256(b"".join(text[x:y])[:-1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:])]
            counts = counts.astype(np.int32)
            yield pa.record_batch({
                "row": np.arange(row, row + n), "doc_id": block["doc_id"], "n_a": n_a, "n_b": n_b,
                "n_groups": np.bincount(owner[kind == 3], minlength=n), "n_links": np.bincount(owner, minlength=n), "groups_sha256": pa.array(digests, pa.string()),
                "pairs": pa.array([pairs[x:y].tobytes() for x, y in zip(cuts, cuts[1:])], pa.binary()),
                "links": pa.array([counts[x:y].tobytes() for x, y in zip(cuts, cuts[1:])], pa.binary())})
            row += n

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, LINKS_SCHEMA)


def pair_counts(linked: DataFrame, identity: np.ndarray) -> DataFrame:
    """In how many documents each pair is linked: ``pair`` and ``n``.

    A task adds up pairs of tokens with the same bytes in a vector over A's ids, and
    the other pairs by sorting; each sends every pair once.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regular, held, size = np.zeros(len(identity), np.int64), [], 0

        def counted(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"pair": pairs, "n": n.astype(np.int64)})

        for batch in batches:
            pairs = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x, np.int64) for x in batch["pairs"].to_pylist())])
            first = pairs >> 32
            plain = identity[first] == (pairs & 0xFFFFFFFF)
            regular += np.bincount(first[plain], minlength=len(identity))
            held.append(pairs[~plain])
            size += len(held[-1])
            if size > HELD_PAIRS:
                yield counted(*np.unique(np.concatenate(held), return_counts=True))
                held, size = [], 0
        seen = np.flatnonzero(regular)
        yield counted(seen << 32 | identity[seen], regular[seen])
        if size:
            yield counted(*np.unique(np.concatenate(held), return_counts=True))

    return linked.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def alignment(docs: DataFrame, vocabulary: Vocabulary, model: bytes, path: str, most_held: int = 2_000_000) -> DataFrame:
    """How each text's tokens under a byte-level BPE (A) and a SentencePiece BPE (B) correspond.

    A encodes a space and the text, B the text, before which it puts a space itself;
    special tokens spelt out are plain text.  A text that is null or empty, or that B
    doesn't give back byte for byte, has no tokens.  Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256`` ('' without tokens), ``n_best`` (links to the token that A's token is
    linked with in most documents, ties included) and ``count_sum`` (for all links, how
    many documents link these two).  Each row counts as a document, whatever its doc_id.

    Links are written to ``path`` and read again once pairs are counted.  At most ``most_held`` of the most
    frequent pairs are held in memory by each task; links of rarer ones are joined with their counts.
    """
    spark = docs.sparkSession
    linked = materialize(link_texts(docs, vocabulary, model), f"{path}/links")
    counts = materialize(pair_counts(linked, same_bytes(vocabulary.tokens, piece_bytes(model))), f"{path}/counts")

    best = np.zeros(len(vocabulary.tokens), np.int64)
    for first, n in counts.groupBy(F.shiftright("pair", 32).alias("first")).agg(F.max("n")).collect():  # a row per token
        best[first] = n
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).toPandas()  # distinct counts, far fewer than pairs
    fits = sizes["n"][sizes["count"].cumsum() <= most_held]
    least = int(fits.min()) if len(fits) else int(best.max(initial=0)) + 1
    held = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((held["pair"].to_numpy(np.int64), held["n"].to_numpy(np.int64), best))

    def counts_of(pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for the rarer ones."""
        known, n, _ = shared.value
        if not len(known):
            return np.zeros(len(pairs), np.int64)
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        return np.where(known[at] == pairs, n[at], 0)

    def unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs = [np.frombuffer(x, np.int64) for x in batch["pairs"].to_pylist()]
        links = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(x, np.int32) for x in batch["links"].to_pylist())])
        return np.repeat(np.arange(len(pairs)), list(map(len, pairs))), np.concatenate([np.zeros(0, np.int64), *pairs]), links.astype(np.int64)

    plain = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, pairs, links = unpacked(batch)
            n = counts_of(pairs)
            top = links * ((n > 0) & (n == shared.value[2][pairs >> 32]))
            sums = {name: np.array([x.sum() for x in np.split(v, np.searchsorted(owner, np.arange(1, len(batch))))][: len(batch)], np.int64) for name, v in (("n_best", top), ("count_sum", links * n))}
            yield pa.record_batch({**{c: batch[c] for c in plain}, **sums})

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, pairs, links = unpacked(batch)
            rare = counts_of(pairs) == 0
            yield pa.record_batch({"row": batch["row"].to_numpy()[owner[rare]], "pair": pairs[rare], "links": links[rare], "best": shared.value[2][pairs[rare] >> 32]})

    totals = linked.mapInArrow(total, LINKS_SCHEMA.partition(", pairs")[0] + ", n_best long, count_sum long")
    if least > 1:  # some pairs aren't held
        links = linked.select("row", "pairs", "links").mapInArrow(rest, "row long, pair long, links long, best long")
        more = links.join(counts.where(F.col("n") < least), "pair").groupBy("row").agg(
            F.sum(F.when(F.col("n") == F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_sum"))
        totals = totals.join(more, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))})
    return totals.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
