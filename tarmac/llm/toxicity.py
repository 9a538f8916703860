"""A toxicity classifier: a bidirectional recurrent network over the words of overlapping windows.

A word enters the network as several numbers, the *evidence*: how much more often
the word itself, and its first and last characters, occur in toxic texts than in
others.  So forms of a word that no labelled text held are recognised by their
characters.  Gated recurrent units read each window in both directions, attention
pools their states, and a text scores as high as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import ALPHANUMERIC_LOWER, BYTE_POWERS, PrefixHash, blocks, mix, text_bytes, word_spans

WINDOW, STEP, HIDDEN = 48, 24, 8
FIRST, LAST = (3, 4, 5, 6), (3, 4, 5)  # lengths in bytes
INPUTS = 1 + len(FIRST) + len(LAST)
TABLE_BITS = 21
SCORE_BYTES = 1 << 19  # texts scored together


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of evidence keys for every word, and where the words of each text begin and the last end."""
    raw, edges = text_bytes(texts)
    begin, end = word_spans(raw, edges, ALPHANUMERIC_LOWER)
    hashed = PrefixHash(ALPHANUMERIC_LOWER.codes[raw], BYTE_POWERS)
    spans = [(begin, end), *[(begin, np.minimum(begin + n, end)) for n in FIRST], *[(np.maximum(end - n, begin), end) for n in LAST]]
    keys = np.empty((len(begin), INPUTS), np.uint32)
    for i, (a, b) in enumerate(spans):
        keys[:, i] = mix(hashed.spans(a, b) + np.uint64(i)) >> np.uint64(64 - TABLE_BITS)
    return keys, np.searchsorted(begin, edges)


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each window begins and the text it belongs to; every text has one, and they overlap by half."""
    counts = 1 + np.maximum(0, -(-(np.diff(first) - WINDOW) // STEP))
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[owner] + place * STEP, owner


def evidence(toxic: np.ndarray, other: np.ndarray, share: float) -> np.ndarray:
    """How far the number of toxic texts is above what ``share`` lets expect, in standard deviations."""
    total = toxic + other
    return (np.clip((toxic - share * total) / np.sqrt(share * (1 - share) * total + 1), -4, 12) / 4).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Gated recurrent units in both directions, attention pooling and one output."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts

    @classmethod
    def fresh(cls, draw: np.random.Generator) -> Network:
        sizes = {"input": (2, INPUTS, 3 * HIDDEN), "state": (2, HIDDEN, 3 * HIDDEN), "shift": (2, 1, 3 * HIDDEN), "attention": (2 * HIDDEN,), "output": (2 * HIDDEN,), "bias": (1,)}
        scale = {"input": 0.4, "state": 0.3, "shift": 0.0, "attention": 0.3, "output": 0.5, "bias": 0.0}
        return cls({k: (draw.standard_normal(v) * scale[k]).astype(np.float32) for k, v in sizes.items()})

    def forward(self, x: np.ndarray, present: np.ndarray, kept: list | None = None) -> np.ndarray:
        """The output of each window; ``x`` is step x window x input, ``present`` marks real words.

        ``kept`` collects what :meth:`backward` needs.
        """
        p, states = self.parts, np.empty((*x.shape[:2], 2 * HIDDEN), x.dtype)
        for way in (0, 1):
            given = x.reshape(-1, INPUTS) @ p["input"][way]
            given = (given + p["shift"][way]).reshape(*x.shape[:2], -1)
            h = np.zeros((x.shape[1], HIDDEN), x.dtype)
            for t in range(len(x)) if way == 0 else reversed(range(len(x))):
                own = h @ p["state"][way]
                gates = sigmoid(given[t, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
                stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = 2 * sigmoid(2 * (given[t, :, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])) - 1
                if kept is not None:
                    kept.append((way, t, h, stay, reset, new, own[:, 2 * HIDDEN :]))
                h = new + stay * (h - new)
                states[t, :, way * HIDDEN : (way + 1) * HIDDEN] = h
        weight = np.exp(np.minimum(states @ p["attention"], 60)) * present
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        if kept is not None:
            kept.append((states, weight, pooled))
        return pooled @ p["output"] + p["bias"][0]

    def backward(self, x: np.ndarray, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all parts, where the loss has ``slope`` by each window's output."""
        p, grads = self.parts, {k: np.zeros_like(v) for k, v in self.parts.items()}
        states, weight, pooled = kept[-1]
        grads["output"], grads["bias"][0] = slope @ pooled, slope.sum()
        to_pooled = slope[:, None] * p["output"]
        to_score = weight * ((states - pooled) * to_pooled).sum(axis=2)
        grads["attention"] = (to_score[:, :, None] * states).sum(axis=(0, 1))
        to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * p["attention"]
        carried = None
        for way, t, h, stay, reset, new, own in reversed(kept[:-1]):
            if t == (len(x) - 1 if way == 0 else 0):
                carried = np.zeros_like(h)
            d = carried + to_states[t, :, way * HIDDEN : (way + 1) * HIDDEN]
            to_new = d * (1 - stay) * (1 - new**2)
            to_stay, to_reset = d * (h - new) * stay * (1 - stay), to_new * own * reset * (1 - reset)
            inputs, recurrent = np.hstack([to_stay, to_reset, to_new]), np.hstack([to_stay, to_reset, to_new * reset])
            grads["input"][way] += x[t].T @ inputs
            grads["shift"][way] += inputs.sum(axis=0)
            grads["state"][way] += h.T @ recurrent
            carried = d * stay + recurrent @ p["state"][way].T
        return grads


@dataclass
class ToxicityModel:
    """Evidence by key, and the network."""

    table: np.ndarray
    network: Network

    def score(self, texts: pa.Array) -> pa.Array:
        found = []
        for block in blocks([pa.record_batch({"text": texts})], "text", SCORE_BYTES):
            keys, first = word_keys(block["text"])
            begin, owner = windows(first)
            worst = np.full(len(first) - 1, -np.inf, np.float32)
            for a in range(0, len(begin), 4096):
                b = slice(a, a + 4096)
                at, present = places(begin[b], first[owner[b] + 1])
                x = self.table[keys[at]] * present[:, :, None] if len(keys) else np.zeros((*at.shape, INPUTS), np.float32)
                np.maximum.at(worst, owner[b], self.network.forward(x, present))
            found.append(sigmoid(worst.astype(float)))
        return pa.array(np.concatenate(found) if found else [], pa.float64())


def places(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word at each step of each window, and which steps lie before the text's ``end``."""
    at = begin + np.arange(WINDOW)[:, None]
    present = at < end
    return np.where(present, at, 0), present.astype(np.float32)


def fit(texts: list[np.ndarray], toxic: np.ndarray, updates: int = 400, batch: int = 64, rate: float = 0.02) -> ToxicityModel:
    """Train on the word keys and labels of a sample.

    A text's own words don't count in the evidence that it is trained with, since
    rare words would otherwise give its label away.  Of each text only the window with the
    highest output is corrected, and both classes weigh alike.  Adam minimises the log loss.
    """
    counts = np.zeros((2, 1 << TABLE_BITS), np.float32)
    for keys, y in zip(texts, toxic):
        counts[int(y), np.unique(keys)] += 1
    share = float(toxic.mean()) if len(toxic) else 0.0
    table = evidence(counts[1], counts[0], share)
    draw = np.random.default_rng(11)
    network = Network.fresh(draw)
    if not 0 < share < 1:
        network.parts["output"] *= 0  # nothing to tell apart: every text scores 0.5
        return ToxicityModel(table, network)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.parts.items()}
    queue = np.zeros(0, int)
    for step in range(1, updates + 1):
        if len(queue) < batch:
            queue = np.concatenate([queue, draw.permutation(len(texts))])
        chosen, queue = queue[:batch], queue[batch:]
        first = np.cumsum([0, *[len(texts[i]) for i in chosen]])
        begin, owner = windows(first)
        at, present = places(begin, first[owner + 1])
        keys, y = np.concatenate([texts[i] for i in chosen]), toxic[chosen].astype(np.float32)
        own = np.repeat(y, np.diff(first))[:, None]
        known = evidence(counts[1][keys] - own, counts[0][keys] - (1 - own), share)
        x = known[at] * present[:, :, None] if len(keys) else np.zeros((*at.shape, INPUTS), np.float32)
        outputs = network.forward(x, present)
        order = np.lexsort((outputs, owner))
        best = order[np.flatnonzero(np.diff(owner[order], append=len(chosen)))]
        kept: list = []
        x = np.ascontiguousarray(x[:, best])
        outputs = network.forward(x, present[:, best], kept)
        slope = (sigmoid(outputs) - y) * np.where(y > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32) / len(chosen)
        for name, grad in network.backward(x, kept, slope).items():
            mean, square = moments[name]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            network.parts[name] -= rate * (1 - step / (updates + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(table, network)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 6000, most_words: int = 20_000) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents what ``labels.toxic`` = 1 looks like.

    ``labels`` has doc_id and toxic; rows where either is null are ignored, and
    so are other columns.  A third of the sample is toxic if there are enough
    such documents.  It is drawn by a hash of doc_id; its size, and
    ``most_words`` taken from one text, bound the one task that trains.  Repeated
    rows count as often as they occur.  Without labels of both kinds, every text scores 0.5.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = known.where("toxic").orderBy(*order).limit(sample // 3).unionByName(known.where("not toxic").orderBy(*order).limit(sample - sample // 3))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            keys, first = word_keys(block["text"])
            found = [keys[a : min(b, a + most_words)].tobytes() for a, b in zip(first, first[1:])]
            yield pa.record_batch({"doc_id": block["doc_id"].cast(pa.int64()), "toxic": block["toxic"], "keys": pa.array(found, pa.binary())})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(x for batch in batches for x in zip(*[batch[c].to_pylist() for c in ("doc_id", "toxic", "keys")]))
        model = fit([np.frombuffer(x, np.uint32).reshape(-1, INPUTS) for _, _, x in rows], np.array([y for _, y, _ in rows], bool))
        parts = {k: pa.array([v.tobytes()], pa.binary()) for k, v in {"table": model.table, **model.network.parts}.items()}
        yield pa.record_batch(parts)

    shapes = {k: v.shape for k, v in Network.fresh(np.random.default_rng(0)).parts.items()}
    features = texts.mapInArrow(extract, "doc_id long, toxic boolean, keys binary").repartition(1)
    row = features.mapInArrow(learn, ", ".join(f"{k} binary" for k in ["table", *shapes])).first()
    return ToxicityModel(np.frombuffer(row["table"], np.float32), Network({k: np.frombuffer(row[k], np.float32).reshape(v) for k, v in shapes.items()}))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """The probability that a text is toxic, from 0 to 1.  Null and empty texts share one score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    return F.arrow_udf(lambda texts: shared.value.score(texts), "double")(F.col(text))
