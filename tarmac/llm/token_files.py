"""Token ids of a corpus in compressed files that can be read from any document on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.bpe import WORD, Encoder, Vocabulary
from tarmac.llm.words import blocks, mix

SHARD_IDS = 1 << 20
SHARD_SCHEMA = "part int, shard int, n_ids long, doc_ids array<long>, ends array<long>, base int, rules binary, lengths binary, symbols binary"


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i]+lengths[i]-1`` for all i, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def re_pair(ids: np.ndarray, base: int, least: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent neighbouring pairs by new symbols, again and again.

    Each round counts all pairs and gives every pair that occurs ``least`` times
    or more a symbol from ``base`` up.  Where chosen pairs overlap, the more
    frequent one is replaced.  It ends when no pair is frequent.  Returns the rules (two symbols each, which may be symbols of
    earlier rules) and the sequence that is left.
    """
    n = len(ids)
    symbols, rules, made = ids.astype(np.int64), [np.zeros((0, 2), np.int64)], 0
    after, before = np.arange(1, n + 1), np.arange(-1, n)  # a linked list, so that late rounds touch only what may change
    place, largest = max(1, n.bit_length()), int(ids.max(initial=0))
    weight, maybe = np.zeros(n + 1, np.int32), np.zeros(n + 1, bool)
    at = np.arange(n - 1)  # where pairs begin that may be frequent: others only get rarer
    while len(at):
        width = max(largest, base + made).bit_length()
        if 2 * width + place > 63:
            break  # a pair and its position no longer fit in one integer
        ranked = np.sort((symbols[at] << width | symbols[after[at]]) << place | at)
        pairs, positions = ranked >> place, ranked & ((1 << place) - 1)
        begins = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
        counts = np.diff(np.r_[begins, len(pairs)])
        often = np.flatnonzero(counts >= least)
        if not len(often):
            break
        often = often[np.lexsort((mix(pairs[begins[often]].astype(np.uint64)), counts[often]))]  # in mixed order, neighbours of equal counts rarely wait for each other
        weight[positions[ragged(begins[often], counts[often])]] = np.repeat(np.arange(1, len(often) + 1), counts[often])
        chosen = np.flatnonzero(weight)  # in order; the weight is 1 + number of the pair that begins here, larger for more frequent ones
        own = weight[chosen]
        weight[chosen] = 0
        touches = after[chosen[:-1]] == chosen[1:]
        left, right = np.r_[0, np.where(touches, own[:-1], 0)], np.r_[np.where(touches, own[1:], 0), 0]
        index = np.arange(len(chosen))
        run = np.maximum.accumulate(np.where(own != left, index, 0))  # in a run of one symbol, every second pair is replaced
        picked = (own > left[run]) & (own >= right) & ((index - run) % 2 == 0)
        here = chosen[picked]
        used, rule = np.unique(own[picked] - 1, return_inverse=True)
        pair = pairs[begins[often[used]]]
        rules.append(np.stack([pair >> width, pair & ((1 << width) - 1)], axis=1))
        second = after[here]
        symbols[here], symbols[second] = base + made + rule, -1
        made += len(used)
        after[here] = after[second]
        before[after[here]] = here
        maybe[chosen] = maybe[here] = maybe[np.maximum(before[here], 0)] = True
        at = np.flatnonzero(maybe)
        maybe[at] = False
        at = at[(symbols[at] >= 0) & (after[at] < n)]
    return np.concatenate(rules), symbols[symbols >= 0]


def expansion_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append((lengths[a - base] if a >= base else 1) + (lengths[b - base] if b >= base else 1))
    return np.array(lengths, np.int64)


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """Undo :func:`re_pair`."""
    symbols = symbols.astype(np.int64)
    while (pair := symbols >= base).any():
        at = np.cumsum(1 + pair) - 1 - pair
        out = np.empty(len(symbols) + int(pair.sum()), np.int64)
        out[at] = np.where(pair, rules[np.where(pair, symbols - base, 0), 0] if len(rules) else symbols, symbols)
        out[at[pair] + 1] = rules[symbols[pair] - base, 1]
        symbols = out
    return symbols


def expand_shard(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """As :func:`expand`, for many symbols: every rule is written out once, then copied where it is used."""
    whole: list[bytes] = []
    for a, b in rules.tolist():
        whole.append((whole[a - base] if a >= base else a.to_bytes(4, "little")) + (whole[b - base] if b >= base else b.to_bytes(4, "little")))
    texts = np.concatenate([np.arange(base, dtype="<u4"), np.frombuffer(b"".join(whole), "<u4")])
    lengths = np.concatenate([np.ones(base, np.int64), np.array(list(map(len, whole)), np.int64) // 4])
    return texts[ragged((np.cumsum(lengths) - lengths)[symbols], lengths[symbols])]


def read_span(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int, begin: int, end: int) -> np.ndarray:
    """Ids ``begin:end`` of a shard, expanding only the symbols that hold them."""
    sizes = np.ones(len(symbols), np.int64)
    sizes[symbols >= base] = lengths[symbols[symbols >= base] - base]
    edges = np.r_[0, np.cumsum(sizes)]
    first, last = np.searchsorted(edges, begin, side="right") - 1, np.searchsorted(edges, end, side="left")
    return expand(symbols[first:last], rules, base)[begin - edges[first] :][: end - begin]


def write_token_files(docs: DataFrame, vocabulary: Vocabulary, path: str, end_id: int = 0) -> None:
    """Write the ids of all texts to ``path``, in ascending order of doc_id.

    Each text's ids are followed by ``end_id``.  Documents are range-partitioned
    by doc_id; a task packs its documents into shards of about a million ids and
    compresses each with its own grammar.  A shard is one row of binary columns
    in Parquet, so Spark's writer commits the files on any store and a lost
    executor's part is written anew.  Null texts count as empty; null doc_ids
    come first, and rows with equal doc_ids follow each other in order of text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file, whatever the corpus

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(shared.value), TaskContext.get().partitionId(), 0
        names, found, held = [], [], 0
        for block in blocks(batches, "text"):
            for name, text in zip(block["doc_id"].to_pylist(), block["text"].to_pylist()):
                if held >= SHARD_IDS:
                    yield shard(part, number, names, found, len(shared.value.tokens))
                    names, found, held, number = [], [], 0, number + 1
                names.append(name)
                found.append(np.append(encode(text), np.uint32(end_id)))
                held += len(found[-1])
        if names:
            yield shard(part, number, names, found, len(shared.value.tokens))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(pack, SHARD_SCHEMA).write.parquet(path, compression="zstd")


def encoder(vocabulary: Vocabulary, special: bool = True):
    """A function from a text to its ids, as :class:`~tarmac.llm.bpe.Encoder` gives them but in compiled code.

    Without ``special``, special tokens spelt out in a text are plain text.
    """
    ranks = {token: i for i, token in enumerate(vocabulary.tokens) if i not in vocabulary.special.values()}
    fast = tiktoken.Encoding("vocabulary", pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens=vocabulary.special if special else {})
    slow = Encoder(vocabulary)
    if not special:
        slow.special = None

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern matcher gives up on very long runs of white space
            return np.frombuffer(slow.encode(text), np.uint32)

    return encode


def shard(part: int, number: int, names: list[int | None], found: list[np.ndarray], base: int) -> pa.RecordBatch:
    ids = np.concatenate(found)
    rules, symbols = re_pair(ids, base)
    row = {
        "part": part, "shard": number, "n_ids": len(ids), "doc_ids": names, "ends": np.cumsum([len(x) for x in found]).tolist(), "base": base,
        "rules": rules.astype(np.uint32).tobytes(), "lengths": expansion_lengths(rules, base).astype(np.uint32).tobytes(), "symbols": symbols.astype(np.uint32).tobytes(),
    }
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.record_batch({k: pa.array([v], kind) for (k, v), kind in zip(row.items(), kinds)})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it) and ids.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))  # a small row for each million ids

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2).astype(np.int64)
                ids = expand_shard(np.frombuffer(row["symbols"], np.uint32), rules, row["base"])
                begins = [0, *row["ends"][:-1]]
                yield pa.record_batch({
                    "start": np.array(begins, np.int64) + row["start"],
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "ids": pa.array([ids[a:b].tobytes() for a, b in zip(begins, row["ends"])], pa.binary()),
                })

    placed = shards.join(starts, ["part", "shard"])  # before ids are written out, which takes several times the space
    docs = placed.select("start", "base", "doc_ids", "ends", "rules", "symbols").mapInArrow(unpack, "start long, doc_id long, ids binary")
    return docs.select("doc_id", "start", "ids")
