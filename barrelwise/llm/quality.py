"""Text quality by a small byte-level convolutional network in numpy.

A text is read as bytes in overlapping chunks that cover all of it.  Learned filters of
eight bytes slide over each chunk byte by byte, and their strongest response in the chunk counts; the
highest and the mean of these over all chunks give one probability.  As a filter is linear
in its bytes, sliding it is a sum of table look-ups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, CHUNK, FILTERS = 8, 256, 16
#: Labelled texts that the network learns from; more change its accuracy little.
SAMPLE = 3000
KEEP_FROM = 0.7


def _chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of all texts with ``WIDTH`` bytes of overlap, and the number of each text's."""
    counts = np.array([max(1, -(-len(t) // CHUNK)) for t in texts])
    padded = b"".join(t.ljust(n * CHUNK, b"\0") for t, n in zip(texts, counts, strict=True))
    data = np.frombuffer(padded, np.uint8).reshape(-1, CHUNK)
    after = np.zeros((len(data), WIDTH), np.uint8)
    after[:-1] = data[1:, :WIDTH]
    after[np.cumsum(counts) - 1] = 0  # nothing of the next text
    return np.hstack([data, after]), counts


class QualityNetwork:
    """Parameters: look-up tables of the filters, their biases, and the output layer."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "tables": rng.normal(0, 0.05, (WIDTH, 256, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "out": rng.normal(0, 0.3, 2 * FILTERS).astype(np.float32),
            "level": np.zeros(1, np.float32)}

    def _responses(self, chunks: np.ndarray, where: bool = False):
        """Strongest response of each filter in each chunk (and its position if asked)."""
        best = np.empty((len(chunks), FILTERS), np.float32)
        at = np.empty((len(chunks), FILTERS), np.int64) if where else None
        tables = self.weights["tables"]
        for k in range(0, len(chunks), 64):  # small enough for the processor's cache
            part = chunks[k:k + 64]
            total = tables[0][part[:, :CHUNK]]
            for j in range(1, WIDTH):
                total += tables[j][part[:, j:j + CHUNK]]
            best[k:k + 64] = total.max(axis=1)
            if where:
                at[k:k + 64] = total.argmax(axis=1)
        return best + self.weights["bias"], at

    def _pooled(self, best: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active = np.maximum(best, 0)
        first = np.cumsum(counts) - counts
        return active, np.hstack([np.maximum.reduceat(active, first),
                                  np.add.reduceat(active, first) / counts[:, None]])

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability of good quality for each text."""
        if not len(texts):
            return np.zeros(0)
        chunks, counts = _chunks(texts)
        _, pooled = self._pooled(self._responses(chunks)[0], counts)
        score = pooled.astype(np.float64) @ self.weights["out"] + float(self.weights["level"][0])
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))

    def _gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        chunks, counts = _chunks(texts)
        best, at = self._responses(chunks, where=True)
        active, pooled = self._pooled(best, counts)
        score = pooled @ self.weights["out"] + self.weights["level"]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / len(labels)
        to_pool = error[:, None] * self.weights["out"]
        owner = np.repeat(np.arange(len(counts)), counts)
        highest = (active == pooled[owner, :FILTERS]).astype(np.float32)
        highest /= np.add.reduceat(highest, np.cumsum(counts) - counts)[owner]  # ties share
        to_chunk = (to_pool[owner, :FILTERS] * highest
                    + to_pool[owner, FILTERS:] / counts[owner, None]) * (best > 0)
        tables = np.empty_like(self.weights["tables"])
        rows, filters = np.arange(len(chunks))[:, None], np.arange(FILTERS)
        for j in range(WIDTH):
            cell = chunks[rows, at + j].astype(np.int64) * FILTERS + filters
            tables[j] = np.bincount(cell.ravel(), to_chunk.ravel(), 256 * FILTERS).reshape(256, -1)
        return {"tables": tables, "bias": to_chunk.sum(axis=0), "out": error @ pooled,
                "level": error.sum(keepdims=True)}

    def fit(self, texts: Sequence[bytes], labels: np.ndarray, epochs: int = 8,
            batch: int = 32, rate: float = 0.01, seed: int = 0) -> QualityNetwork:
        """Learn from labelled texts (1 is good) by Adam on the logistic loss."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                some, step = order[at:at + batch], step + 1
                found = self._gradients([texts[i] for i in some], labels[some])
                for k, slope in found.items():
                    slope = slope + 1e-5 * self.weights[k]
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.99 * square[k] + 0.01 * slope * slope
                    size = rate * (1 - epoch / epochs) / (1 - 0.9 ** step)
                    self.weights[k] = (self.weights[k] - size * mean[k]
                                       / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
                                       ).astype(np.float32)
        return self


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityNetwork:
    """Learn from at most ``sample`` labelled documents, drawn by a hash of their ids.

    Rows of ``labels`` without an id or label, and held-out ids, are not used.  An id with
    several labels or texts counts once.
    """
    drawn = (labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
             .filter(F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # The sample is bounded, so it is sent to where the documents are.
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .groupBy("doc_id").agg(F.max("quality").alias("quality"), F.min("text").alias("text"))
            .orderBy("doc_id").limit(sample).toPandas())
    texts = [(t or "").encode("utf-8", "replace") for t in rows["text"]]
    network = QualityNetwork()
    return network.fit(texts, rows["quality"].to_numpy(np.float32)) if len(texts) else network


def quality_score(network: QualityNetwork, text: Column) -> Column:
    """Probability that a text is of good quality; a null text counts as empty."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        out = [network.probabilities([(t or "").encode("utf-8", "replace")
                                      for t in texts.iloc[at:at + 256]])
               for at in range(0, len(texts), 256)]
        return pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return run(text)


def score_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row of ``docs``."""
    network = train_quality(docs, labels, sample)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(network, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
