"""Mine hard negatives: for an anchor and each of its positives, the closest vectors of other labels below the positive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lampwire.llm.common import one_row_each, stored
from lampwire.session import work_dir

#: Bytes of anchors that tasks compare with all rows in one pass, and rows and anchors multiplied at once.
PASS_BYTES, ROWS_AT_ONCE, ANCHORS_AT_ONCE = 16_000_000, 8_192, 1_024
#: Whole numbers up to here are exact as doubles.
EXACT = 2**53


def whole_numbers(vectors: pa.ListArray, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, a row for each vector, filled up with zeros to ``width``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(np.clip(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale, -1.7e308, 1.7e308))
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; those beyond 64 bits stop at the limits."""
    if left.size and right.size and np.abs(left).max() * np.abs(right).max() * left.shape[1] >= EXACT:
        exact = np.array([[int(x) for x in row] for row in left], object) @ np.array([[int(x) for x in row] for row in right], object).T
        return np.clip(exact, 1 - 2**63, 2**63 - 1).astype(np.int64)
    return (left @ right.T).astype(np.int64)


class Best:
    """The ``k`` highest scores of each group so far; ties go to the smaller id."""

    def __init__(self, k: int):
        self.k = k
        self.rows = np.zeros((3, 0), np.int64)  # group, score, id

    def add(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        """``scores`` and ``fits`` have a row for each of ``groups`` and a column for each of ``ids``."""
        if fits.shape[1] > self.k:  # leave out what k others of the same block exceed
            open_scores = np.where(fits, scores, np.iinfo(np.int64).min)
            fits = fits & (scores >= np.partition(open_scores, -self.k, axis=1)[:, -self.k, None])
        at, row = np.nonzero(fits)
        group, score, own = np.concatenate([self.rows, [groups[at], scores[at, row], ids[row]]], axis=1)
        order = np.lexsort((own, ~score, group))  # ~score falls as the score rises, without overflow
        group, score, own = group[order], score[order], own[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        self.rows = np.stack([group, score, own])[:, place < self.k]


def _scan(rows: DataFrame, anchors: pd.DataFrame, scale: int, width: int, k: int, limits: np.ndarray | None) -> DataFrame:
    """Each task's best ``k`` rows for every slot of every anchor: ``anchor_id, slot, score, other_id``.

    Without ``limits`` an anchor has one slot, for all other rows of its label.
    With them, slot ``i`` takes rows of other labels with scores up to
    ``limits[:, i]`` and above ``limits[:, i + 1]``.
    """
    given = pa.array(anchors["embedding"].tolist(), pa.list_(pa.float64()))
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    slots = 1 if limits is None else limits.shape[1] - 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, best = whole_numbers(given, scale, width), Best(k)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                vectors = whole_numbers(part["embedding"], scale, width)
                for first in range(0, len(asked), ANCHORS_AT_ONCE):
                    at = np.arange(first, min(first + ANCHORS_AT_ONCE, len(asked)))
                    scores = products(asked[at], vectors)
                    same = own_labels[at, None] == labels
                    if limits is None:
                        best.add(at, scores, ids, same & (own_ids[at, None] != ids))
                    else:
                        for slot in range(slots):
                            fits = (scores <= limits[at, slot, None]) & (scores > limits[at, slot + 1, None])
                            best.add(at * slots + slot, scores, ids, fits & ~same)
        group, score, other = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own_ids[group // slots], group % slots, score, other)],
                                         ["anchor_id", "slot", "score", "other_id"])

    found = rows.select("vec_id", "label", "embedding").mapInArrow(search, "anchor_id long, slot long, score long, other_id long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _lowest(scores: np.ndarray, percent: int) -> np.ndarray:
    """The smallest whole number of at least ``percent`` per cent of each score, without overflow."""
    return scores // 100 * percent + -(-(scores % 100) * percent // 100)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score nearly as high.

    A score is the inner product of two vectors whose components count as
    ``floor(scale * x)``; higher comes first, ties go to the smaller ``vec_id``.
    An anchor's positives are its ``positives`` best other rows of its label.  A
    negative has another label and between ``percent`` and 100 per cent of the positive's score.

    The scores of an anchor's positives cut all scores into disjoint slots.
    Tasks keep the best rows of each slot, and so does the merge of all tasks.
    The rows at or below one positive are those of its slot and all lower
    ones, so one scan answers the overlapping ranges of all positives.  The
    anchors go to the rows in passes of at most ``PASS_BYTES``; no vector is shuffled.

    Rows whose id, label or vector is null, or that hold null or non-finite
    components, take no part; shorter vectors count as filled up with zeros.  Of rows
    with one ``vec_id`` the largest label and vector counts.  Scores beyond 64 bits stop
    at these limits.  A positive below 0 has no negatives.  Needs ``vec_id, label, embedding``;
    ``anchors`` is a condition on these.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    fit = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = one_row_each(vectors.select("vec_id", F.col("label").cast("long").alias("label"), numbers.alias("embedding"))
                        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & fit), "vec_id")
    asked = stored(rows.where(anchors), "anchors")
    width = max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)
    passes = -(-asked.count() * width * 8 // PASS_BYTES)
    path = work_dir(spark, "hard-negatives")
    layout = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], layout).write.parquet(path)
    for i in range(passes):
        some = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toPandas()
        if len(some):
            _negatives(rows, some, positives, negatives, percent, scale, width).write.mode("append").parquet(path)
    return spark.read.schema(layout).parquet(path)


def _negatives(rows: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, percent: int, scale: int, width: int) -> DataFrame:
    """The negatives of one pass of anchors."""
    near = stored(_scan(rows, anchors, scale, width, positives, None)
                  .select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"), "positives")
    found = near.where("positive_score >= 0").toPandas()
    least = found.groupby("anchor_id")["positive_score"].min().reindex(anchors["vec_id"], fill_value=0).to_numpy(np.int64)
    limits = np.repeat(_lowest(least, percent)[:, None] - 1, positives + 1, axis=1)  # equal limits make an empty slot
    limits[pd.Index(anchors["vec_id"]).get_indexer(found["anchor_id"]), found["rank"] - 1] = found["positive_score"]
    best = (_scan(rows, anchors, scale, width, negatives, limits).groupBy("anchor_id")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "other_id"))).alias("below")))
    lowest = F.col("positive_score").cast("decimal(20,0)") * percent
    inside = F.filter("below", lambda x: (-x["down"] <= F.col("positive_score")) & (-x["down"].cast("decimal(20,0)") * 100 >= lowest))
    return (near.join(best, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(inside, 1, negatives)))
            .select("anchor_id", "positive_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.other_id").alias("negative_id"),
                    "positive_score", (-F.col("col.down")).alias("negative_score")))
