"""A text quality classifier: naive Bayes features under a linear support vector machine."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import SPACED_LOWER, Words, blocks, text_bytes

GRAM_BITS = 18
PATTERNS = 16  # which of four neighbouring words repeat the one before them
SIZE = (1 << GRAM_BITS) + PATTERNS


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """The n-grams that occur in each text: runs of four bytes, hashed, and of repeated words."""
    raw, edges = text_bytes(texts)
    wide = raw.astype(np.uint32)
    grams = np.zeros(len(raw), np.uint32)
    if len(raw) > 3:
        runs = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
        grams[:-3] = runs * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)
    words = Words(texts, SPACED_LOWER)
    again = np.zeros(len(words.hashes), np.int64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    for i in range(len(texts)):
        a, b = edges[i], max(edges[i], edges[i + 1] - 3)
        flags = again[words.first[i] : words.first[i + 1]]
        patterns = flags[1:-3] + 2 * flags[2:-2] + 4 * flags[3:-1] + 8 * flags[4:] if len(flags) > 4 else flags[:0]
        yield np.concatenate([np.unique(grams[a:b]).astype(np.int64), (1 << GRAM_BITS) + np.unique(patterns)])


@dataclass
class QualityModel:
    """Weights of the indicators, and the sigmoid that turns a margin into a probability."""

    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        """The decision value of a text, scaled to unit length, so that long texts don't weigh more."""
        length = np.sqrt(np.square(self.ratios[found]).sum())
        return float(self.weights[found].sum() / length) if length else 0.0

    def score(self, texts: pa.Array) -> pa.Array:
        margins = [self.margin(x) for block in blocks([pa.record_batch({"text": texts})], "text") for x in indicators(block["text"])]
        return pa.array(1 / (1 + np.exp(-(self.slope * np.array(margins, float) + self.shift))), pa.float64())


def fit(found: list[np.ndarray], good: np.ndarray, c: float = 1.0, passes: int = 12) -> QualityModel:
    """Train on the indicators and labels of a sample.

    Indicators are scaled by the log of how much more often they occur in good
    texts than in bad ones.  Dual coordinate descent on the hinge loss then
    finds the separating weights, both classes counting alike.  A fifth of the
    sample is held back to fit the sigmoid.
    """
    held = np.arange(len(found)) % 5 == 4
    counts = np.ones((2, SIZE))
    for x, y in zip(found, good):
        counts[int(y), x] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(shares[1] / shares[0])
    train = [i for i in np.flatnonzero(~held) if np.square(ratios[found[i]]).sum() > 0]
    values = {i: ratios[found[i]] / np.sqrt(np.square(ratios[found[i]]).sum()) for i in train}
    balance = [c * len(good) / max(1, 2 * (good == y).sum()) for y in (0, 1)]
    weights, alpha = np.zeros(SIZE), np.zeros(len(found))
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(train):
            x, y = found[i], 1 if good[i] else -1
            gradient = y * (weights[x] @ values[i]) - 1
            new = min(max(alpha[i] - gradient, 0), balance[int(good[i])])
            if new != alpha[i]:
                weights[x] += (new - alpha[i]) * y * values[i]
                alpha[i] = new
    model = QualityModel(weights * ratios, ratios, 1.0, 0.0)
    margins, y = np.array([model.margin(found[i]) for i in np.flatnonzero(held)]), good[held].astype(float)
    slope, shift = 1.0, 0.0
    targets = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    for _ in range(50 if len(y) else 0):  # Newton's method, slightly damped
        p = 1 / (1 + np.exp(-(slope * margins + shift)))
        w = p * (1 - p)
        hessian = np.array([[w @ margins**2, w @ margins], [w @ margins, w.sum()]]) + 1e-3 * np.eye(2)
        slope, shift = np.array([slope, shift]) - np.linalg.solve(hessian, [(p - targets) @ margins + 1e-3 * slope, (p - targets).sum() + 1e-3 * shift])
    return QualityModel(model.weights, ratios, float(slope), float(shift))


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> QualityModel:
    """Learn from at most ``sample`` labelled documents what ``labels.quality`` = 1 looks like.

    ``labels`` has doc_id and quality; rows where either is null are ignored.
    The sample is drawn by a hash of doc_id.  Its size bounds what is broadcast
    and the one task that trains.  Without any labelled document, every text
    scores 0.5.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int").alias("quality"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pa.record_batch({"quality": block["quality"], "found": pa.array([x.astype(np.int32).tobytes() for x in indicators(block["text"])], pa.binary())})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [x for batch in batches for x in zip(batch["found"].to_pylist(), batch["quality"].to_pylist())]
        rows.sort()
        model = fit([np.frombuffer(x, np.int32) for x, _ in rows], np.array([y > 0 for _, y in rows], bool))
        parts = {"weights": model.weights.tobytes(), "ratios": model.ratios.tobytes(), "slope": model.slope, "shift": model.shift}
        yield pa.record_batch({k: pa.array([v]) for k, v in parts.items()})

    features = texts.mapInArrow(extract, "quality int, found binary").repartition(1)
    row = features.mapInArrow(learn, "weights binary, ratios binary, slope double, shift double").first()
    return QualityModel(np.frombuffer(row.weights), np.frombuffer(row.ratios), row.slope, row.shift)


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The probability that a text is good, from 0 to 1.  Null and empty texts share one score."""
    return F.arrow_udf(lambda texts: model.score(texts), "double")(F.col(text))
