"""Score documents for toxicity with a support vector machine on gapped letter sequences."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwire.llm.common import stored, table

#: Labelled documents to learn from, about: toxic and clean ones.
LEARN_TOXIC, LEARN_CLEAN = 1_500, 4_500
#: Landmarks: words that mark toxic documents, and common words of clean ones.
TOXIC_LANDMARKS, CLEAN_LANDMARKS = 192, 64
#: Standard errors by which a word must be more common in toxic documents, so that chance gives none.
SURE = 4.0
#: Letters that are compared in sequence, over how many letters of text they may spread, and the weight of each letter between.
SEQUENCE, SPREAD, GAP = 4, 6, 0.6
#: Letters in a passage, passages taken from a document in each round, and rounds.
PASSAGE, PASSAGES, ROUNDS = 16, 3, 2
#: Letters of a text that are worked on at once.
BLOCK = 16_000

#: Where the letters of a sequence stand, after the first.
PLACES = list(combinations(range(1, SPREAD), SEQUENCE - 1))
CODES = 32**SEQUENCE


def _letter_kinds() -> np.ndarray:
    """Letters without case and accents as 1 to 26, others as 27 to 31, all else as 0."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x250):
        base = unicodedata.normalize("NFD", chr(code).lower())[0]
        kinds[code] = ord(base) - 96 if "a" <= base <= "z" else (27 + code % 5) * base.isalpha()
    kinds[0x250:] = 27 + np.arange(0x250, 0x110000) % 5
    return kinds


_KINDS = _letter_kinds()


def letters(text: str | None) -> np.ndarray:
    """A text as numbers below 32, with a blank before and after it.  Words spelled out letter by letter are joined."""
    kinds = _KINDS[np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    blank = kinds == 0
    between = np.zeros(len(kinds), bool)
    between[2:-2] = blank[2:-2] & blank[:-4] & blank[4:] & ~blank[1:-3] & ~blank[3:-1]
    return kinds[~between]


def sequences(text: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Weight and codes of the sequences that start at each letter (last axis), for each way to place their letters."""
    n = text.shape[-1]
    wide = np.concatenate([text, np.zeros((*text.shape[:-1], SPREAD), np.uint8)], axis=-1).astype(np.int32)
    first = {i: wide[..., :n] << 15 | wide[..., i:n + i] << 10 for i, _, _ in PLACES}
    last = {d: wide[..., :-d] << 5 | wide[..., d:] for d in range(1, SPREAD - 2)}
    for i, j, k in PLACES:
        yield GAP ** (k - SEQUENCE + 1), first[i] | last[k - j][..., j:n + j]


def passage_sums(text: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Summed weights of the sequences that start in each passage of the text."""
    sums = np.zeros(len(text) + 1)
    for start in range(0, len(text), BLOCK):
        part = text[start:start + BLOCK + SPREAD]
        own = sum(np.float32(weight) * weights.take(codes) for weight, codes in sequences(part))[:BLOCK]
        sums[start + 1:start + 1 + len(own)] = own
    sums = np.cumsum(sums)
    return sums[PASSAGE:] - sums[:-PASSAGE] if len(text) > PASSAGE else sums[-1:]


def worst_passages(text: np.ndarray, weights: np.ndarray, n: int) -> list[tuple[float, bytes]]:
    """The ``n`` passages with the largest sums that do not overlap, largest first."""
    sums, found = passage_sums(text, weights), []
    while len(found) < n and (best := sums.max()) > -np.inf:
        at = int(sums.argmax())
        found.append((float(best), text[at:at + PASSAGE].tobytes().ljust(PASSAGE, b"\0")))
        sums[max(0, at - PASSAGE + 1):at + PASSAGE] = -np.inf
    return found


class Landmarks:
    """Nyström features: the kernel of a passage with each landmark word, made orthogonal.

    The kernel counts the sequences that two strings share, each weighted by
    its gaps.  It is linear in them, so a machine on these features is
    also one weight for each sequence.
    """

    def __init__(self, words: list[str]):
        shared = [(row, weight, codes) for row, word in enumerate(words) for weight, codes in sequences(letters(word))]
        self.used, place = np.unique(np.concatenate([codes for _, _, codes in shared]), return_inverse=True)
        counts = np.zeros((len(words), len(self.used)))
        np.add.at(counts, (np.concatenate([np.full(len(codes), row) for row, _, codes in shared]), place),
                  np.concatenate([np.full(len(codes), weight) for _, weight, codes in shared]))
        counts[:, self.used == 0] = 0
        self.counts = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
        size, turn = np.linalg.eigh(self.counts @ self.counts.T + 0.01 * np.eye(len(words)))
        self.root = (turn / np.sqrt(size)) @ turn.T

    def features(self, passages: np.ndarray) -> np.ndarray:
        place = np.full(CODES, -1)
        place[self.used] = np.arange(len(self.used))
        out = np.zeros((len(passages), len(self.counts)))
        for weight, codes in sequences(passages):
            row, at = np.nonzero(place[codes] >= 0)
            if len(row):
                first = np.flatnonzero(np.diff(row, prepend=-1))
                out[row[first]] += weight * np.add.reduceat(self.counts.T[place[codes[row, at]]], first)
        return out @ self.root

    def weights(self, normal: np.ndarray) -> np.ndarray:
        """The weight of each sequence, for a machine's weights of the features."""
        out = np.zeros(CODES, np.float32)
        out[self.used] = (self.root @ normal) @ self.counts
        return out


def separate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 12) -> np.ndarray:
    """Linear support vector machine with squared hinge loss by Newton steps; ``y`` is 1 or -1, the bias comes last."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    normal = np.zeros(x.shape[1])
    for _ in range(steps):
        short = 1 - y * (x @ normal)
        near = short > 0
        pull = 2 * weight[near, None] * x[near]
        normal -= np.linalg.solve(ridge + pull.T @ x[near], ridge @ normal - pull.T @ (y * short)[near])
    return normal


def calibrate(margin: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slope and shift that make margins log odds (Platt's method: targets stay off 0 and 1)."""
    goal = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, line = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (p - goal))
        line = line - step / max(1, np.abs(step).max())
    return line


def held_out() -> Column:
    """Documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of the documents to learn from, chosen by a hash; the size does not grow with the corpus."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    clean, toxic = known.agg(F.count_if(~F.col("toxic")), F.count_if("toxic")).first()
    share = F.when(F.col("toxic"), LEARN_TOXIC / max(toxic, LEARN_TOXIC)).otherwise(LEARN_CLEAN / max(clean, LEARN_CLEAN))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("learn")), F.lit(2**30)) < share * 2**30
    measured = F.pmod(F.xxhash64("doc_id", F.lit("measure")), F.lit(5)) == 0
    return stored(docs.select("doc_id", "text").join(F.broadcast(known.where(drawn)), "doc_id").where("text is not null")
                  .select("text", "toxic", measured.alias("measured")), "labelled")


def _landmark_words(known: DataFrame) -> dict[str, float]:
    """Landmarks, and by how many standard errors each is more common in toxic documents; 0 for common words of clean ones."""
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,24}"), F.lit(0)))).alias("word")
    n_toxic, n_clean = known.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    counts = stored(known.select("toxic", word).groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")), "landmarks")
    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    apart = (F.col("toxic") / n_toxic - F.col("clean") / n_clean) / F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    found = counts.select("word", "clean", F.when((share < 1) & (apart > SURE), apart).otherwise(0.0).alias("marks"))
    return {row["word"]: row["marks"] for part, order, n in ((found.where("marks > 0"), "marks", TOXIC_LANDMARKS),
                                                             (found.where("marks = 0"), "clean", CLEAN_LANDMARKS))
            for row in part.orderBy(F.desc(order), "word").limit(n).collect()}


def _learn(known: DataFrame) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Weights of sequences, bias and calibration, or None if nothing tells toxic documents from others."""
    words = _landmark_words(known)
    if not any(words.values()):
        return None
    landmarks, bias, line = Landmarks(list(words)), 0.0, np.array([1.0, 0.0])
    weights = landmarks.weights(np.linalg.solve(landmarks.root, np.array(list(words.values()))))
    passages: list[pd.DataFrame] = []
    for turn in range(ROUNDS + 1):
        def worst(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([(t, m, place, *x) for text, t, m in zip(batch["text"], batch["toxic"], batch["measured"], strict=True)
                                    for place, x in enumerate(worst_passages(letters(text), weights, PASSAGES))],
                                   columns=["toxic", "measured", "place", "margin", "passage"])

        found = known.mapInPandas(worst, "toxic boolean, measured boolean, place int, margin double, passage binary").toPandas()
        found["margin"] += bias
        if turn == ROUNDS:
            top = found[found["place"] == 0]
            apart = top[top["measured"]] if top[top["measured"]]["toxic"].nunique() == 2 else top
            line = calibrate(apart["margin"].to_numpy(), apart["toxic"].to_numpy(bool))
            break
        # Most passages of a toxic document are clean: its worst one counts, and others that look toxic too.
        found = found[~found["measured"] | (found.groupby("toxic")["measured"].transform("mean") == 1)]
        worst_of_each = found["margin"].where(found["place"] == 0).ffill()
        least = np.where(found["toxic"], 0, -1) if turn else np.where(found["toxic"], worst_of_each / 2, 0)
        found = found[(found["place"] == 0) | (found["margin"] > least)]
        passages = [x[~x["toxic"]] for x in passages] + [found]
        rows = pd.concat(passages).drop_duplicates(["toxic", "passage"]).sort_values(["toxic", "passage"])
        toxic = rows["toxic"].to_numpy(bool)
        given = np.stack([np.frombuffer(p, np.uint8) for p in rows["passage"]])
        x = np.concatenate([landmarks.features(part) for part in np.array_split(given, -(-len(given) // 1000))])
        *normal, bias = separate(x, np.where(toxic, 1, -1), np.where(toxic, 3.0, 1.0))
        weights = landmarks.weights(np.array(normal))
    return weights, bias, line


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability that each document is toxic, as ``labels.toxic`` marks it.

    Short passages are compared by the letters they share in the same order,
    even with other letters between, so ``id.iot`` is still close to the word.
    The machine sees their kernel with landmark words only.  Labels belong to
    whole documents, so it learns in rounds: from each toxic document it takes the passages
    that look worst so far, from clean ones those that it would take for toxic.
    About ``LEARN_TOXIC`` and ``LEARN_CLEAN`` labelled documents are used, none of them held out.  A document
    is as toxic as its worst passage; a fifth of the labelled ones turns this into a probability.

    Only the text enters a score; a null text counts as empty.  Repeated rows are scored each.  Without
    labels of both kinds every score is the share of toxic labels, or 0 if there are none.
    Needs ``doc_id, text`` and ``doc_id, toxic``.

    Returns ``doc_id, held_out, score, predicted``.
    """
    known = _labelled(docs, labels)
    n, toxic = known.agg(F.count(F.lit(1)), F.count_if("toxic")).first()
    model, constant = _learn(known) if 0 < toxic < n else None, toxic / max(n, 1)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score: float | np.ndarray = constant
            if model:
                weights, bias, (slope, shift) = model
                margins = np.array([passage_sums(letters(text), weights).max() + bias for text in batch["text"]])
                score = 1 / (1 + np.exp(-np.clip(margins * slope + shift, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score})

    return (docs.select("doc_id", "text").mapInPandas(judge, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, data: str) -> DataFrame:
    """Toxicity scores of all documents of a data folder."""
    return score_toxicity(table(spark, data, "documents"), table(spark, data, "labels"))
