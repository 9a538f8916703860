"""Documents that are nearly the same, by the words that they share."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.words import SPACED_LOWER, Words, blocks, mix, small_batches
from tarmac.session import new_run_dir
from tarmac.sources.tables import materialize

SHINGLE = 5
BANDS = 32
HASHES = 2 * BANDS  # two permutations a band, each giving a minimum and a maximum
SMALLEST = 256  # shingles kept for a first comparison
MISSED = 1e-7  # chance that an estimate rules out a pair that is just similar enough
BLOCK = 1000  # documents of a bucket compared in one task
FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(block: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes."""
    words = Words(block["text"], SPACED_LOWER)
    begin, found = words.windows_or_whole(SHINGLE)
    edges = np.searchsorted(begin, words.first)
    for a, b in zip(edges, edges[1:]):
        yield np.unique(found[a:b])


def min_max(shingles: np.ndarray) -> np.ndarray:
    """The min-max signature of a set: a row for each permutation.

    Every permutation gives two values, its smallest and its largest image, so a
    signature takes half as many permutations as values.
    """
    low, high = np.full(HASHES, (1 << 64) - 1, np.uint64), np.zeros(HASHES, np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        images = FACTORS[:, None] * shingles[None, at : at + (1 << 14)]
        np.minimum(low, images.min(axis=1), out=low)
        np.maximum(high, images.max(axis=1), out=high)
    return np.stack([mix(low), mix(high)], axis=1)


def bands_of(signature: np.ndarray) -> np.ndarray:
    """One hash for each band, which joins the four values of two permutations."""
    parts = signature.reshape(BANDS, 4) * np.array([1, 3, 5, 7], np.uint64)
    return mix(parts.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def sketches(texts: DataFrame) -> DataFrame:
    """``key``, number of shingles, 128-bit hash of the shingle set, and bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sizes, names, bands = [], [], []
            for shingles in shingle_sets(block):
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(bands_of(min_max(shingles)).view(np.int64) if len(shingles) else [])
            yield pa.record_batch({"key": block["key"], "n": pa.array(sizes, pa.int64()), "content": pa.array(names, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})

    return texts.mapInArrow(run, "key long, n long, content binary, bands array<long>")


def profiles(texts: DataFrame) -> DataFrame:
    """``key`` with its whole shingle set, one byte of each signature value, its bands, and its smallest shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = list(shingle_sets(block))
            signatures = [min_max(x) for x in sets]
            yield pa.record_batch({
                "key": block["key"], "shingles": pa.array([x.tobytes() for x in sets], pa.binary()),
                "signature": pa.array([x.astype(np.uint8).tobytes() for x in signatures], pa.binary()),
                "bands": pa.array([bands_of(x).tobytes() for x in signatures], pa.binary()),
                "smallest": pa.array([(x[:SMALLEST] >> np.uint64(32)).astype(np.uint32).tobytes() for x in sets], pa.binary()),
            })

    return texts.mapInArrow(run, "key long, shingles binary, signature binary, bands binary, smallest binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets share at least ``percent`` % of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("key").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    return pairs.select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def likely(members: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket, aren't connected yet, and may be similar enough.

    ``members`` has a row for each bucket (``band`` and its number ``place``) and
    document: key, component, n, signature, bands, smallest, and ``parts``, into how
    many blocks the bucket is split.  Every two blocks of a bucket meet in a task of
    their own, so a bucket may hold any number of documents.  There, signatures
    rule out most pairs; the smallest shingles of the others are compared, which
    is exact for sets of up to SMALLEST.  Each of these two estimates leaves a
    margin that a pair which is just similar enough exceeds with a chance of
    MISSED, far less often than such a pair shares no bucket.
    """

    def run(table: pa.Table) -> pa.Table:
        key, component, n, block = (table[c].to_numpy() for c in ("key", "component", "n", "block"))
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, 2 * HASHES)
        bands = np.frombuffer(b"".join(table["bands"].to_pylist()), np.uint64).reshape(-1, BANDS)
        smallest = [np.frombuffer(x, np.uint32) for x in table["smallest"].to_pylist()]
        place, one, other = (table[c][0].as_py() for c in ("place", "one", "other"))
        found = []
        for i in range(len(key)):
            fits = (component > component[i]) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i]))
            if one != other:
                fits &= block != block[i]
            rest = np.flatnonzero(fits)
            rest = rest[(signature[rest] == signature[i]).mean(axis=1) >= percent / 100 - margin(2 * HASHES)]
            first = (bands[rest] == bands[i]).argmax(axis=1)  # a pair counts in the first bucket that it shares
            found += [(key[i], key[j]) for j in rest[first == place] if may_match(smallest[i], smallest[j], n[i], n[j], percent)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    block = F.pmod(F.xxhash64("key"), "parts").cast("int")
    split = members.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    split = split.withColumns({"one": F.least("block", "with"), "other": F.greatest("block", "with")}).drop("with", "parts")
    return split.groupBy("band", "one", "other").applyInArrow(run, "a long, b long")


def margin(sampled: int) -> float:
    """How far a share among ``sampled`` members may fall below the true one, but for a chance of MISSED (Hoeffding's bound)."""
    return math.sqrt(-math.log(MISSED) / (2 * max(sampled, 1)))


def may_match(x: np.ndarray, y: np.ndarray, n_x: int, n_y: int, percent: int) -> bool:
    """Whether two sets of n_x and n_y may be similar enough, by their smallest members."""
    whole = max(n_x, n_y) <= SMALLEST
    if not whole:  # up to this value, both lists are complete
        top = min(a[-1] for a, size in ((x, n_x), (y, n_y)) if size > SMALLEST)
        x, y = x[: np.searchsorted(x, top, side="right")], y[: np.searchsorted(y, top, side="right")]
    both = len(np.intersect1d(x, y))
    union = len(x) + len(y) - both
    if whole:  # two shared shingles may have the same upper half
        return 100 * (both + 1) >= percent * union
    return both >= union * (percent / 100 - margin(union))


def near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document with the group of near copies that it belongs to.

    Two documents are linked if their sets of five-word shingles share at least
    ``percent`` % of their union; a group is everything that links connect.

    Documents with equal sets are taken together first.  Min-max signatures then
    put the others into buckets, one for each band.  In every bucket, all are
    compared with the smallest doc_id, on whole sets, which connects most
    copies with as many comparisons as there are documents.  Only members of a
    bucket that this leaves unconnected are then compared with each other; see
    :func:`likely`.  Two documents that are just similar enough share no bucket
    with a chance of 1 in 200,000, and rarer still the more similar they are.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (whether it is this one).  Words are runs of non-blank characters,
    A-Z taken as a-z; a text of one to four words is one shingle.  Documents
    without words, or without a doc_id, stay alone and are kept.  Rows that
    repeat a doc_id count as one document that has the links of all of them.
    """
    folder = new_run_dir(docs.sparkSession, "near-copies")
    with small_batches(docs.sparkSession):
        texts = docs.select(F.col("doc_id").cast("long").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
        sketched = materialize(sketches(texts), f"{folder}/sketches")
        sets = sketched.where("n > 0 and key is not null").groupBy("content").agg(F.min("key").alias("key"), F.first("n").alias("n"), F.first("bands").alias("bands"))
        sets = materialize(sets, f"{folder}/sets")
        banded = sets.select("key", "n", F.posexplode("bands").alias("place", "band"))
        buckets = banded.groupBy("band").agg(F.min("key").alias("center"), F.count("*").alias("size")).where("size > 1")
        buckets = materialize(buckets, f"{folder}/buckets")
        members = materialize(banded.join(buckets, "band"), f"{folder}/members")
        known = materialize(profiles(texts.join(members.select("key").distinct(), "key", "left_semi")), f"{folder}/profiles")

        stars = members.where("key <> center").select(F.col("key").alias("a"), F.col("center").alias("b")).distinct()
        links = materialize(confirmed(stars, known, percent), f"{folder}/links")
        groups = materialize(components(links, f"{folder}/stars"), f"{folder}/groups")

        members = members.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
        members = materialize(members, f"{folder}/grouped")
        split = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).where("low < high")
        split = materialize(split.select("band", "parts"), f"{folder}/split")
        open_members = members.join(split, "band").join(known.select("key", "signature", "bands", "smallest"), "key").select("band", "place", "key", "n", "component", "parts", "signature", "bands", "smallest")
        pairs = materialize(likely(open_members, percent).distinct(), f"{folder}/pairs")
        more = materialize(confirmed(pairs, known, percent), f"{folder}/more-links")
        groups = materialize(components(links.union(more), f"{folder}/all"), f"{folder}/all-groups")

    found = sets.select("content", "key").join(groups.withColumnRenamed("node", "key"), "key", "left").select("content", F.coalesce("component", "key").alias("component"))
    found = materialize(found, f"{folder}/found")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return sketched.select("key", "n", "content").join(found, "content", "left").select(
        F.col("key").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept")
    )
