"""Byte-level BPE: texts to token ids and back, from a public vocabulary file."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import blocks

# Unicode's white space; Python's own class also holds four control characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No token reaches from a word into the white space after it, so these pieces encode on their own.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# The split pattern of byte-level BPE vocabularies.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+".replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
)
# Python's own classes agree with it on these characters, and are several times faster.
LATIN = re.compile("[\x00-\x1b -\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]*")
LATIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


def byte_alphabet() -> dict[str, int]:
    """The visible character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merge ranks and special tokens of a ``tokenizer.json`` of byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        alphabet, ids = byte_alphabet(), spec["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        if any(re.search(f"[{SPACE}]", x) for x in self.special):
            raise ValueError(f"{path} has special tokens with white space")
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.tokens[i] = bytes(alphabet[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = [ids[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]


def merge(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge neighbours, lowest rank first and leftmost among equals, until none can be.

    ``ranks`` maps a pair (first << 32 | second) to its rank, ``merged`` a rank to
    the new symbol.  The symbols form a doubly linked list; a queue holds rank
    and place of every pair that could merge.  A merge leaves older entries
    behind, which are skipped since another pair, or none, now begins there.
    """
    n, rank_of = len(symbols), ranks.get
    pairs = [rank_of(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])]
    queue = [rank * n + i for i, rank in enumerate(pairs) if rank >= 0]
    if not queue:
        return symbols
    heapify(queue)
    pairs.append(-1)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while queue:
        rank, i = divmod(heappop(queue), n)
        if pairs[i] != rank:
            continue
        j = after[i]
        new = symbols[i] = merged[rank]
        symbols[j] = pairs[i] = pairs[j] = -1
        after[i] = j = after[j]
        if j < n:
            before[j] = i
            rank = pairs[i] = rank_of(new << 32 | symbols[j], -1)
            if rank >= 0:
                heappush(queue, rank * n + i)
        j = before[i]
        if j >= 0:
            rank = pairs[j] = rank_of(symbols[j] << 32 | new, -1)
            if rank >= 0:
                heappush(queue, rank * n + j)
    return [x for x in symbols if x >= 0]


class Words(dict):
    """The ids of each word met so far, found by :func:`merge` when first asked for."""

    MOST = 400_000  # kept at a time, which takes about 100 MB

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        known = self.vocabulary
        symbols = merge([known.byte_ids[b] for b in word.encode()], known.ranks, known.merged)
        ids = self[word] = array("i", symbols).tobytes()
        return ids


class Encoder(dict):
    """The ids of each piece met so far: a word with its punctuation and the white space before it."""

    MOST = 150_000

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.words = vocabulary, Words(vocabulary)
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def __missing__(self, piece: str) -> bytes:
        ids = []
        for i, part in enumerate(self.special.split(piece) if self.special else [piece]):
            if i % 2:
                ids.append(array("i", [self.vocabulary.special[part]]).tobytes())
            else:
                split = LATIN_WORD if LATIN.fullmatch(part) else WORD
                ids += map(self.words.__getitem__, split.findall(part))
        found = self[piece] = b"".join(ids)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as 32-bit integers."""
        for known in (self, self.words):
            if len(known) > known.MOST:
                known.clear()
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


def lists_of_ids(ids: list[bytes]) -> pa.ListArray:
    edges = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text.

    Ids are those of the vocabulary's own tokenizer without added start or end
    tokens; a special token spelt out in a text gets its id.  Null and empty
    texts have no ids.  Rows are handled one by one, whatever their doc_id, and
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file, whatever the corpus

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for block in blocks(batches, "text"):
            ids = [encoder.encode(text) for text in block["text"].to_pylist()]
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": lists_of_ids(ids)})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``: the tokens' bytes, joined and read as UTF-8.

    Special tokens are written out.  Bytes that are not UTF-8, as a cut list of
    ids can leave, become U+FFFD.  Null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.array(shared.value.tokens, object)
        for batch in batches:
            lists = (x.values.to_numpy(zero_copy_only=False) if x.is_valid else [] for x in batch["ids"])
            texts = [b"".join(tokens[x]).decode("utf-8", "replace") if len(x) else "" for x in lists]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")

