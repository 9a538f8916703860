"""Words of whole texts as 64-bit hashes, computed on Arrow's UTF-8 buffers.

Every operator that compares word sequences (near duplicates, contamination,
repeated passages) works on these hashes.  The hash of a word or of a run of
words is a Rabin-Karp polynomial taken from prefix sums, so the hash of any
span costs the same whatever its length, and equal spans hash equally in every
task.  Delimiters are ASCII bytes, which never occur inside a longer UTF-8
character; no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 17  # a worker's scratch arrays take about fifty times as much
MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size - 1, b, np.uint64))])
                for b in (self.base, self.inverse)
            )
        return self.up, self.down


class PrefixHash:
    """Hashes of spans of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, powers: Powers):
        up, self.down = powers.upto(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def spans(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.down[begin])


BYTE_POWERS, WORD_POWERS = Powers(0x9E3779B97F4A7C15), Powers(0xD6E8FEB86659FD93)


class Alphabet:
    """Which bytes belong to words, and how each byte counts."""

    def __init__(self, delimiters: bytes, fold_case: bool):
        self.in_word = np.ones(256, bool)
        self.in_word[list(delimiters)] = False
        folded = np.arange(256)
        if fold_case:
            folded[65:91] += 32
        self.codes = mix((folded + 1).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


WHITE_SPACE = b" \t\n\x0b\x0c\r"
SPACED = Alphabet(WHITE_SPACE, fold_case=False)
SPACED_LOWER = Alphabet(WHITE_SPACE, fold_case=True)
# Letters, digits and everything beyond ASCII, A-Z taken as a-z.
ALPHANUMERIC_LOWER = Alphabet(bytes([*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]), fold_case=True)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts, null as empty, and where each text begins and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data and edges[-1] > edges[0] else np.zeros(0, np.uint8)
    return raw, edges - edges[0]


def word_spans(raw: np.ndarray, edges: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends in the bytes of texts that begin and end at ``edges``."""
    inside = alphabet.in_word[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = edges[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


class Words:
    """The words of an array of texts: ``hashes``, and ``first[i]:first[i+1]`` for text i."""

    def __init__(self, texts: pa.Array, alphabet: Alphabet):
        raw, edges = text_bytes(texts)
        begin, end = word_spans(raw, edges, alphabet)
        self.hashes = PrefixHash(alphabet.codes[raw], BYTE_POWERS).spans(begin, end)
        self.first = np.searchsorted(begin, edges)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self._runs = PrefixHash(self.hashes, WORD_POWERS)

    def runs(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the word runs ``begin[i]:end[i]``."""
        return self._runs.spans(begin, end)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each window of k words inside one text begins, and its hash."""
        if len(self.owner) < k:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        begin = np.flatnonzero(self.owner[: len(self.owner) - k + 1] == self.owner[k - 1 :])
        return begin, self.runs(begin, begin + k)

    def windows_or_whole(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`windows`, and a text of fewer than k words is one window; sorted by text."""
        begin, hashes = self.windows(k)
        short = np.flatnonzero((self.counts > 0) & (self.counts < k))
        if len(short):
            begin = np.concatenate([begin, self.first[short]])
            hashes = np.concatenate([hashes, self.runs(self.first[short], self.first[short + 1])])
            order = np.argsort(begin, kind="stable")
            begin, hashes = begin[order], hashes[order]
        return begin, hashes


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text each."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(sizes):
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


@contextmanager
def small_batches(spark: SparkSession, limit: int = 8 << 20) -> Iterator[None]:
    """Hand Python workers at most about ``limit`` bytes at a time in jobs that run inside the block.

    Spark's own limit is 64 MB, of which an executor holds several copies for each task.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, limit)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
