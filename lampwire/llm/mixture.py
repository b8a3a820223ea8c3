"""Mix the documents of several sources to target amounts of words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampwire.llm.common import SPACE, stored, table, text_or_empty
from lampwire.operators.joins import broadcast_if_small

WEIGHTS = (5, 2, 1)
#: Documents that one task rounds together, and residual groups that meet in one node of the tree.
BUCKET_ROWS, FAN_IN = 20_000, 32
TRIES = 16
SETTLED = "doc_id long, source string, size long, bucket long, copies double"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target``: how many words the mix should take from each source.

    Sources in code point order, null last, get the ``weights`` in turn and share
    ``epochs`` times all words.  A target stops at ``most`` times its source; the
    excess goes to the others by weight until no target is above its limit.
    ``sizes`` has the columns ``source, size``.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                     .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))),
                     "source-sizes")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * epochs
    per_weight, limit = -1.0, F.col("source_size") * most
    full = F.lit(False)
    while True:
        taken, left = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                  F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        now = (total - (taken or 0.0)) / left if left else per_weight
        if now <= per_weight or not left:
            break
        per_weight = now
        full = F.col("weight") * per_weight >= limit
    return sources.select("source", "source_size",
                          F.least(limit, F.col("weight") * max(per_weight, 0.0)).alias("target"))


def _round_pairs(sizes: np.ndarray, shares: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Make all shares but one whole, moving words between two documents at a time.

    Each step moves words from one document to the other until one of the two
    shares is 0 or 1.  The direction is drawn so that every expected share
    stays, and the sum of size times share never changes.  With the largest
    documents first, the one left with a fraction is mostly a small one.
    """
    shares = shares.tolist()
    open_at = None
    for i, size in enumerate(sizes.tolist()):
        if not 0.0 < shares[i] < 1.0:
            continue
        if open_at is None:
            open_at = i
            continue
        j, other = open_at, float(sizes[open_at])
        up = min(size * (1 - shares[i]), other * shares[j])
        down = min(size * shares[i], other * (1 - shares[j]))
        gain = up if draws[i] * (up + down) < down else -down
        ends = {i: shares[i] + gain / size, j: shares[j] - gain / other}
        for k, share in ends.items():
            shares[k] = 0.0 if share < 1e-9 else 1.0 if share > 1 - 1e-9 else share
        open_at = next((k for k in (i, j) if 0.0 < shares[k] < 1.0), None)
    return np.array(shares)


def _settle(level: int, last: bool, seed: int):
    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        random = np.random.default_rng([seed, level, *(int(k) for k in key)])
        whole = np.floor(rows["copies"].to_numpy())
        shares = rows["copies"].to_numpy() - whole
        for at in rows.groupby("source", dropna=False, sort=False).indices.values():
            sizes, best = rows["size"].to_numpy()[at], np.inf
            for _ in range(TRIES):  # until the document left with a fraction is small beside the others
                tried = _round_pairs(sizes, shares[at], random.random(len(at)))
                left = sizes[(tried > 0) & (tried < 1)].sum()
                if left < best:
                    part, best = tried, left
                if left <= sizes.sum() / 100:
                    break
            shares[at] = np.where((part > 0) & (part < 1), random.random() < part, part) if last else part
        return rows.assign(copies=whole + shares)[["doc_id", "source", "size", "bucket", "copies"]]
    return settle


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: float = 1.5, most: float = 2.0,
                seed: int = 1) -> DataFrame:
    """Decide how often the mix repeats each document, so that sources reach their targets.

    A document should appear ``target / source_size`` times; the whole part is
    certain, the fraction is rounded by the pivotal method.  Buckets of
    documents are rounded by themselves and leave at most one fraction per
    source; these fractions meet in a tree of further rounds.  A source's words
    then differ from its target by less than one document.  The result depends
    only on the rows and ``seed``.

    Size is the number of words between ASCII white space; null and blank texts
    have none and appear 0 times.  Null is a source of its own.  Needs the
    columns ``doc_id, text, source``, others are ignored.

    Returns ``doc_id, size, source_size, target, taken, copies``.
    """
    words = F.regexp_count(text_or_empty(), F.lit(f"[^{SPACE}]+")).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size")), "word-counts")
    targets = broadcast_if_small(source_targets(sized, weights, epochs, most).withColumnRenamed("source", "of"))
    buckets = max(1, -(-sized.count() // BUCKET_ROWS))
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket"),
                    wanted.alias("copies")))
    level, done = 0, None
    while True:
        last = buckets == 1 and level > 0
        keys = ["bucket"] if level == 0 else ["bucket", F.pmod(F.xxhash64("source"), F.lit(1024)).alias("part")]
        settled = stored(rows.groupBy(*keys).applyInPandas(_settle(level, last, seed), SETTLED), "mixture")
        whole = F.col("copies") == F.floor("copies")
        done = settled.where(whole) if done is None else done.unionByName(settled.where(whole))
        if last:
            break
        buckets = -(-buckets // FAN_IN)
        rows = settled.where(~whole).withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
        level += 1
    return (done.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"),
                    F.col("copies").cast("int").alias("copies")))


def document_mixture(spark: SparkSession, data: str) -> DataFrame:
    """All documents of a data folder mixed at weights 5, 2 and 1 to one and a half times their words."""
    return mix_sources(table(spark, data, "documents"))
