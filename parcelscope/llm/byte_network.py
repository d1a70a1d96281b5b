"""Document quality from raw bytes by a small convolutional network.

Filters of 32 bytes slide over the whole text in steps of 8.  Each filter
sees the bytes through a learned embedding, and how well the chunk repeats
itself at a short distance.  The strongest response of each filter anywhere
in the text enters one logistic unit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.sampling import sample_per_value
from parcelscope.llm.text_columns import add_text_columns

STEP, STEPS = 8, 4
WIDTH = STEP * STEPS
PERIODS = range(1, 41)
BLOCK = 1 << 15


@dataclass
class Network:
    """``embedding`` is by byte; ``filters`` by step of a chunk, input and filter."""

    embedding: np.ndarray
    filters: np.ndarray
    repetition: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def responses(self, data: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """The response of each filter to each chunk of padded bytes."""
        width = self.filters.shape[2]
        inputs = self.embedding[data].reshape(len(data) // STEP, -1)
        parts = inputs @ self.filters.transpose(1, 0, 2).reshape(inputs.shape[1], -1)
        out = repeats[:, None] * self.repetition + self.bias
        for k in range(STEPS):
            out += parts[k : k + len(out), k * width : (k + 1) * width]
        return out

    def score(self, text: str | None) -> float:
        """The chance of label 1, between 0 and 1; an empty or null text is one empty chunk."""
        data, repeats = chunks(text)
        best = np.full(len(self.bias), -np.inf, np.float32)
        for at in range(0, len(repeats), BLOCK):
            part = repeats[at : at + BLOCK]
            own = data[at * STEP : (at + len(part) + STEPS - 1) * STEP]
            best = np.maximum(best, self.responses(own, part).max(0))
        return float(_logistic(np.maximum(best, 0) @ self.output + self.offset[0]))


def chunks(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The bytes, padded to whole chunks, and for each chunk the largest share
    of bytes that equal the byte some 1 to 40 places before."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    steps = max(STEPS, -(-len(raw) // STEP))
    data = np.zeros(steps * STEP, np.uint8)
    data[: len(raw)] = raw
    most = np.zeros(steps - STEPS + 1, np.uint8)
    for period in PERIODS:
        same = np.zeros(len(data), bool)
        np.equal(raw[period:], raw[:-period], out=same[period : max(period, len(raw))][: max(0, len(raw) - period)])
        counts = np.bitwise_count(same.view(np.uint64))
        np.maximum(most, sum(counts[k : k + len(most)] for k in range(STEPS)), out=most)
    return data, most.astype(np.float32) / WIDTH


def fit(texts: list[str], labels: np.ndarray, filters: int = 24, width: int = 4, epochs: int = 12,
        batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """Train on texts and their labels (0 or 1) by Adam on the log loss."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    net = Network(draw(256, width, scale=0.5), draw(STEPS, STEP * width, filters, scale=0.15), draw(filters, scale=1),
                  np.zeros(filters, np.float32), draw(filters, scale=0.3), np.zeros(1, np.float32))
    ready, labels = [chunks(t) for t in texts], np.asarray(labels, np.float32)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    updates = 0
    for epoch in range(epochs):
        order = rng.permutation(len(ready))
        for at in range(0, len(order), batch):
            updates += 1
            chosen = order[at : at + batch]
            slopes = _slopes(net, [ready[i] for i in chosen], labels[chosen])
            step = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**updates) / (1 - 0.9**updates)
            for p, slope, (first, second) in zip(net.parameters(), slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                p -= step * first / (np.sqrt(second) + 1e-8)
    return net


def _slopes(net: Network, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean loss; only the chunk that won a filter's maximum passes any on."""
    filters, size = len(net.bias), net.embedding.shape[1]
    best = np.empty((len(rows), filters), np.float32)
    data = np.empty((len(rows), filters, WIDTH), np.uint8)
    repeats = np.empty((len(rows), filters), np.float32)
    for i, (raw, own) in enumerate(rows):
        out = net.responses(raw, own)
        at = out.argmax(0)
        best[i], repeats[i] = out[at, np.arange(filters)], own[at]
        data[i] = raw[at[:, None] * STEP + np.arange(WIDTH)]
    active = np.maximum(best, 0)
    error = (_logistic(active @ net.output + net.offset) - labels) / len(rows)
    passed = error[:, None] * net.output * (best > 0)
    inputs = net.embedding[data].reshape(len(rows), filters, STEPS, STEP * size)
    by_byte = np.einsum("bf,ksf->bfks", passed, net.filters).reshape(-1, size)
    embedding = np.stack([np.bincount(data.ravel(), by_byte[:, i], 256) for i in range(size)], 1)
    return [embedding.astype(np.float32), np.einsum("bf,bfks->ksf", passed, inputs), (passed * repeats).sum(0),
            passed.sum(0), error @ active, error.sum(keepdims=True)]


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def learn_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 1500, longest: int = 200_000) -> Network:
    """A network for ``labels.quality``, fitted to a bounded sample of ``documents``.

    About ``sample_rows`` documents of each label are drawn, with equal weight
    of both labels; the labels drawn are few enough to go to every executor.
    Drawn texts count whole, wherever in them lies what the label is about;
    those of over ``longest`` characters are left out of the sample.  An id
    that several rows share gives one of them.  Rows without a text or label
    teach nothing; without any row of one of the labels every score is near
    that of the other, and without any row at all scores mean nothing.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = sample_per_value(known.join(documents.select("doc_id").distinct(), "doc_id"), "quality", "doc_id",
                             sample_rows)
    rows = documents.where(F.length("text") <= longest).select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = rows.groupBy("doc_id").agg(F.min(F.struct("quality", "text")).alias("row")).select("row.*")
    rows = sorted(map(tuple, rows.collect()))
    return fit([text for _, text in rows], np.array([label for label, _ in rows]))


def score_quality(documents: DataFrame, network: Network, keep: list[str] | None = None) -> DataFrame:
    """``documents`` and ``quality_score``, from 0 to 1, over the whole text."""
    return add_text_columns(documents, "text", lambda texts: [[network.score(t) for t in texts]],
                            "quality_score double", keep=keep)
