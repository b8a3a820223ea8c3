"""Score documents for quality with word vectors learned from the corpus and a small network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwire.llm.common import stored, table
from lampwire.llm.hashing import STEP, Spans, mixed

#: Word classes, numbers per word vector, and non-zero numbers in a word's random index vector.
WORDS, WIDTH, MARKS = 16_384, 64, 4
#: Labelled documents that the network learns from, at most.
LEARN_ROWS = 20_000
#: Word classes per row while vectors are added up, and rows that meet in one sum.
SLICE, FAN_IN = 1024, 64

_KIND = np.full(256, 3, np.uint8)  # punctuation and other signs
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[48:58] = 2
_KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1


class Words:
    """Classes of a text's words; runs of letters, digits and signs are words of their own."""

    def __init__(self):
        self.spans = Spans()

    def of(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        kind = np.concatenate([[0], _KIND[raw], [0]])
        edges = np.flatnonzero(kind[1:] != kind[:-1])
        starts, ends = edges[:-1], edges[1:]
        real = kind[1:][starts] > 0
        starts, ends = starts[real], ends[real]
        if not len(starts):
            return np.zeros(0, np.int64)
        return (self.spans.of(raw, starts, ends) % np.uint64(WORDS)).astype(np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero numbers in each word's random index vector."""
    drawn = mixed(np.arange(WORDS * MARKS, dtype=np.uint64) * STEP + STEP).reshape(WORDS, MARKS)
    return (drawn % np.uint64(WIDTH)).astype(np.int64), 1.0 - 2.0 * ((drawn >> np.uint64(40)) & np.uint64(1))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Random indexing over all documents: each class of words gets the sum of its neighbours' index vectors.

    Tasks add up whole matrices of a fixed size; these are added in a tree, so
    neither a task nor the driver receives more than ``FAN_IN`` of them.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, (places, signs) = Words(), _index_vectors()
        total, waiting, size = np.zeros(WORDS * WIDTH), [], 0

        def add() -> None:
            ids = np.concatenate(waiting)
            for left, right in ((ids[:-1], ids[1:]), (ids[1:], ids[:-1])):
                fit = (left >= 0) & (right >= 0)
                left, right = left[fit], right[fit]
                for m in range(MARKS):
                    total[:] += np.bincount(left * WIDTH + places[right, m], signs[right, m], WORDS * WIDTH)

        for batch in batches:
            for text in batch["text"]:
                waiting += [words.of(text), np.array([-1])]
                size += len(waiting[-2])
                if size > 1_000_000:
                    add()
                    waiting, size = [], 0
        if waiting:
            add()
            task = int(np.random.default_rng().integers(2**62))
            yield pd.DataFrame({"task": task, "slice": range(WORDS // SLICE),
                                "sums": [x.tobytes() for x in total.astype(np.float32).reshape(WORDS // SLICE, -1)]})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x, np.float32) for x in rows["sums"]], axis=0, dtype=np.float64)
        return pd.DataFrame({"task": rows["task"].iloc[:1], "slice": rows["slice"].iloc[:1],
                             "sums": [total.astype(np.float32).tobytes()]})

    layout = "task long, slice int, sums binary"
    parts = stored(docs.select("text").mapInPandas(count, layout), "word-vectors")
    while (n := parts.count() // (WORDS // SLICE)) > 1:
        parts = stored(parts.groupBy("slice", F.pmod("task", F.lit(-(-n // FAN_IN)))).applyInPandas(add_up, layout), "word-vectors")
    total = np.zeros((WORDS // SLICE, SLICE * WIDTH), np.float32)
    for row in parts.collect():
        total[row["slice"]] += np.frombuffer(row["sums"], np.float32)
    vectors = total.reshape(WORDS, WIDTH)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _pooled(text: str | None, words: Words, vectors: np.ndarray) -> np.ndarray:
    """Mean of a document's word vectors, then how much the words vary: repeated words hardly do."""
    ids = words.of(text)
    out = np.zeros(WIDTH + 4, np.float32)
    if len(ids):
        own = vectors[ids]
        out[:WIDTH] = own.mean(axis=0)
        again = (own[1:] * own[:-1]).sum(axis=1).mean() if len(ids) > 1 else 0.0
        repeated = (ids[2:] == ids[:-2]).mean() if len(ids) > 2 else 0.0
        out[WIDTH:] = out[:WIDTH] @ out[:WIDTH], again, repeated, np.log1p(len(ids))
    return out


class Network:
    """Two layers and a temperature that makes the outputs calibrated probabilities."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1000, seed: int = 1):
        random = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                        random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        order = random.permutation(len(x))
        held, used = order[:len(x) // 5], order[len(x) // 5:]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        step = 0
        for _ in range(max(25, steps * 256 // max(1, len(used)))):
            for at in np.array_split(random.permutation(used), max(1, len(used) // 256)):
                step += 1
                for i, slope in enumerate(self._slopes(x[at], y[at])):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope**2
                    self.weights[i] = self.weights[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (
                        np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        if len(held):
            raw = self._raw(x[held])
            self.temperature = min(np.geomspace(0.25, 20, 60), key=lambda t: np.logaddexp(0, np.where(y[held] > 0, -raw, raw) / t).mean())

    def _raw(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((x - self.mean) / self.scale @ a + b, 0) @ c + d

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        a, b, c, d = self.weights
        x = (x - self.mean) / self.scale
        inner = np.maximum(x @ a + b, 0)
        off = (1 / (1 + np.exp(-np.clip(inner @ c + d, -30, 30))) - y) / len(y)
        back = np.outer(off, c) * (inner > 0)
        return [x.T @ back + 1e-3 * a, back.sum(axis=0), inner.T @ off, off.sum(keepdims=True)]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._raw(x) / self.temperature, -30, 30)))


def held_out() -> Column:
    """Documents whose labels are kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Probability that each document is good, as ``labels.quality`` marks it.

    Word vectors come from all documents.  A document is the mean of its words'
    vectors; a network of two layers learns from at most ``LEARN_ROWS`` labelled
    documents, chosen by a hash, none of them held out.  A fifth of these sets the
    temperature.  Only the text enters a score; a null or empty text has the
    score of a zero vector.  Without labels of both kinds every score is the
    share of good labels, or 1 if there are none.  Needs ``doc_id, text`` and
    ``doc_id, quality``.

    Returns ``doc_id, held_out, score, predicted``.
    """
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "x": [_pooled(t, words, vectors) for t in batch["text"]]})

    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_ROWS))
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .mapInPandas(pool, "doc_id long, quality double, x array<float>").toPandas().sort_values("doc_id"))
    y = rows["quality"].to_numpy(float)
    network = Network(np.stack(rows["x"]).astype(float), y) if 0 < y.sum() < len(y) else None
    constant = float(y.mean()) if len(y) else 1.0

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words()
        for batch in batches:
            if len(batch):
                x = np.stack([_pooled(t, words, vectors) for t in batch["text"]]).astype(float)
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": network.score(x) if network else constant})

    return (docs.select("doc_id", "text").mapInPandas(judge, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Quality scores of all documents of a data folder."""
    return score_quality(table(spark, data, "documents"), table(spark, data, "labels"))
