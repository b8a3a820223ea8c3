"""Exact nearest vectors by integer inner product, from bit-sliced blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampwire.llm.common import one_row_each, stored, table

BLOCK_ROWS, PACK_QUERIES = 8_192, 256
LARGEST = float(2**61)


def _slices(values: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Bitmaps of a block: ``[component, bit, word]``, the smallest value and the number of bits."""
    low = int(values.min(initial=0))
    shifted = (values - low).astype(np.uint64)
    bits = max(1, int(shifted.max(initial=0)).bit_length())
    rows = -(-len(values) // 64) * 64
    planes = np.zeros((values.shape[1], bits, rows // 8), np.uint8)
    for b in range(bits):
        plane = np.zeros((values.shape[1], rows), np.uint8)
        plane[:, :len(values)] = ((shifted >> np.uint64(b)) & np.uint64(1)).T
        planes[:, b] = np.packbits(plane, axis=1, bitorder="little")
    return planes.view(np.uint64), low, bits


def _add(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Add bitmaps of different weights: full adders turn three of a weight into a sum and a carry."""
    total, weight = [], 0
    while weight <= max(columns):
        maps = np.concatenate(columns[weight]) if columns.get(weight) else None
        while maps is not None and len(maps) > 1:
            if len(maps) == 2:
                maps, carry = maps[:1] ^ maps[1:], maps[:1] & maps[1:]
            else:
                n = len(maps) // 3
                a, b, c = maps[:n], maps[n:2 * n], maps[2 * n:3 * n]
                half = a ^ b
                maps, carry = np.concatenate([half ^ c, maps[3 * n:]]), (a & b) | (half & c)
            columns.setdefault(weight + 1, []).append(carry)
        total.append(maps)
        weight += 1
    return total


def _top(total: list[np.ndarray], open_rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` rows with the largest sums, from the highest bit down; ties to the first rows."""
    sure, tied = np.zeros_like(open_rows), open_rows
    for plane in reversed(total):
        if plane is None:
            continue
        ones = tied & plane[0]
        n = int(np.bitwise_count(sure | ones).sum())
        if n > k:
            tied = ones
        else:
            sure, tied = sure | ones, tied & ~plane[0]
            if n == k:
                tied = np.zeros_like(tied)
                break
    places = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, tied)]
    return np.concatenate([places[0], places[1][:max(0, k - len(places[0]))]])


def _search(values: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The best ``k`` rows of a block for each query; ``ids`` rise."""
    planes, low, bits = _slices(values)
    flipped = ~planes
    everyone = np.packbits(np.arange(planes.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
    found = []
    for query, query_id in zip(queries, query_ids, strict=True):
        columns: dict[int, list[np.ndarray]] = {}
        size = np.abs(query)
        for bit in range(int(size.max(initial=0)).bit_length()):
            on = (size >> bit) & 1 > 0
            for source, rows in ((planes, on & (query > 0)), (flipped, on & (query < 0))):
                for b in range(bits) if rows.any() else ():
                    columns.setdefault(bit + b, []).append(source[rows, b])
        open_rows = everyone.copy()
        own = np.searchsorted(ids, query_id)
        if own < len(ids) and ids[own] == query_id:
            open_rows[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        total = _add(columns) if columns else []
        at = _top(total, open_rows, k)
        scores = [0] * len(at)
        for weight, plane in enumerate(total):
            if plane is not None:
                ones = (plane[0][at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1)
                scores = [s + (int(o) << weight) for s, o in zip(scores, ones, strict=True)]
        # The slices hold value - low, and for negative factors the complement of that.
        shift = low * sum(query.tolist()) - ((1 << bits) - 1) * sum(size[query < 0].tolist())
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at],
                                   "score": [min(max(s + shift, -2**63), 2**63 - 1) for s in scores]}))
    return pd.concat(found)


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def top_vectors(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """For each ``vec_id`` divisible by ``every``, the ``k`` other vectors with the largest inner product.

    Components count as ``floor(1024 * x)``.  Blocks of vectors are stored as
    bitmaps, one for each bit of each component.  A query adds the bitmaps that
    its own bits select and reads the best rows off the sum, from the highest
    bit down; ties at the border go to the smaller ``vec_id``.  All of it is exact,
    so recall is 1.  Each task handles one block and one pack of queries.

    Vectors that are null or hold null or non-finite components take no part;
    shorter vectors count as filled up with zeros.  Components beyond 2^61 and
    scores beyond 64 bits stop at these limits.  Of rows with one ``vec_id`` the largest vector counts.  Needs ``vec_id, embedding``.

    Returns ``query_id, rank, vec_id, score``.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    fit = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v * 1024, F.lit(LARGEST)), F.lit(-LARGEST))))
    rows = stored(one_row_each(vectors.where(F.col("embedding").isNotNull() & fit).select("vec_id", whole.alias("v")), "vec_id"), "vectors")
    n, widest, asked = rows.agg(F.count(F.lit(1)), F.max(F.size("v")), F.count_if(F.col("vec_id") % every == 0)).first()
    blocks, packs, width = -(-n // BLOCK_ROWS) or 1, -(-asked // PACK_QUERIES) or 1, widest or 0
    block, pack = (F.pmod(F.xxhash64("vec_id"), F.lit(m)) for m in (blocks, packs))
    span = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))) for m in (packs, blocks)]
    stock = rows.withColumn("block", block).withColumn("pack", span[0])
    asks = rows.where(F.col("vec_id") % every == 0).withColumn("pack", pack).withColumn("block", span[1])

    def search(stock: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        if stock.empty or asks.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        stock = stock.sort_values("vec_id")
        return _search(_matrix(stock["v"], width), stock["vec_id"].to_numpy(), _matrix(asks["v"], width),
                       asks["vec_id"].to_numpy(), k)

    best = stock.groupBy("block", "pack").cogroup(asks.groupBy("block", "pack")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding of a data folder."""
    return top_vectors(table(spark, data, "embeddings"))
