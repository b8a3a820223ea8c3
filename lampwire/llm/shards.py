"""Shards of near equal size that keep similar documents together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampwire.llm.common import numbered, stored, table, text_or_empty
from lampwire.operators.joins import broadcast_if_small

#: Steps that a dimension, and each order within a step, are divided into.
STEPS = 4096
DIMENSIONS = ("by_source", "by_lang", "by_size")


def _by_node(values: dict[int, int | str]) -> Column:
    """The value of each row's node, null for nodes without one."""
    return F.coalesce(*(F.when(F.col("node") == n, F.lit(v)) for n, v in values.items()), F.lit(None))


def _ranked(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the rank of ``column`` among its distinct values as ``by_<column>``."""
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(column)).cast("double").alias(f"by_{column}")
    return rows.join(broadcast_if_small(stored(rows.select(column).distinct().select(column, rank), "ranks")), column)


def _weighted_medians(placed: DataFrame, wanted: dict[int, int]) -> dict[int, int]:
    """Per node, the ``code`` below which about ``wanted`` bytes lie.

    Three rounds add up bytes by the leading, middle and last 12 bits of the
    code, each within the step that the round before it found.  Rows with one
    code go whole to the nearer side.
    """
    found, missing = dict.fromkeys(wanted, 0), dict(wanted)
    for shift in (24, 12, 0):
        before = Window.partitionBy("node").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
        sums = (placed.where(F.shiftright("code", shift + 12) == _by_node(found))
                .groupBy("node", F.shiftright("code", shift).alias("step")).agg(F.sum("size").alias("weight")))
        goal = _by_node(missing)
        hits = (sums.withColumn("before", F.coalesce(F.sum("weight").over(before), F.lit(0)))
                .where((F.col("before") <= goal) & (goal < F.col("before") + F.col("weight"))).collect())
        for r in hits:
            found[r["node"]], missing[r["node"]] = r["step"], missing[r["node"]] - r["before"]
            if shift == 0:
                found[r["node"]] += 2 * missing[r["node"]] > r["weight"]
    return found


def _place_heavy(weights: list[int], shards: int) -> tuple[list[int], list[int]]:
    """A shard for each weight, heaviest first into the lightest shard, and the weight that each shard then has."""
    filled, places = [0] * shards, [0] * len(weights)
    for i in sorted(range(len(weights)), key=lambda i: -weights[i]):
        places[i] = filled.index(min(filled))
        filled[places[i]] += weights[i]
    return places, filled


def split_evenly(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Give every document a shard, so that shards hold nearly equal bytes.

    A k-d tree over source, language and size: each node is cut at the weighted
    median of the dimension in which it is widest, until ``shards`` leaves are
    left.  Medians come from sums per step of the dimension, so that Spark adds
    up all documents and the driver sees one cut per node.  Documents in the
    step where a cut falls are ordered by a hash of their text.

    Copies of a text take the place of the copy with the smallest ``doc_id`` and
    stay together.  Groups of copies of over a hundredth of a shard, which would
    make a cut uneven, get their shards first, and the cuts leave room for
    them.  Only a group that is larger than a whole shard is divided, by a hash of ``doc_id``.

    A document's size is the UTF-8 length of its text plus 1; a null text has
    length 0, null source and language count as empty.  Needs the columns
    ``doc_id, text, source, lang``, others are ignored.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: ``slot``
    numbers a shard's documents from 0, ``grown_shard`` is null, as a changed
    number of shards moves all cuts.
    """
    text = text_or_empty()
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.lit(1)).alias("hash"), text_or_empty("source").alias("source"), text_or_empty("lang").alias("lang")), "shard-sizes")
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    rows = _ranked(_ranked(rows, "source"), "lang")
    same = ["hash", "text_crc32", "size"]
    weight = F.col("size") * F.col("n")
    first = stored(rows.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "by_source", "by_lang")).alias("first"))
                   .where("n > 1").select(*same, "first", weight.alias("weight")), "shard-copies")
    heavy = first.where((F.col("weight") * 100 * shards > total) & (F.col("weight") * shards <= total)).select(*same, "weight").collect()
    places, filled = _place_heavy([r["weight"] for r in heavy], shards)
    own_shard = F.create_map(*(F.lit(x) for r, place in zip(heavy, places, strict=True) for x in (f"{r['hash']}:{r['text_crc32']}:{r['size']}", place)))
    rows = (rows.join(first, same, "left")
            .withColumns({c: F.coalesce(f"first.{c}", c) for c in ("by_source", "by_lang")})
            .withColumns({"by_size": F.log2("size"), "heavy": F.try_element_at(own_shard, F.concat_ws(":", *same)) if heavy else F.lit(None).cast("int")}))
    ends = rows.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in DIMENSIONS for f in (F.min, F.max))).first()

    def step(c):
        low, high = ends[f"min_{c}"] or 0.0, ends[f"max_{c}"] or 0.0
        return F.floor((F.col(c) - low) / ((high - low) or 1.0) * (STEPS - 1)).cast("int")

    too_large = F.coalesce(F.col("weight") * shards > total, F.lit(False))
    apart = F.when(too_large, F.xxhash64("doc_id")).otherwise(F.xxhash64("hash"))
    order = F.pmod("hash", F.lit(STEPS)) * STEPS + F.pmod(apart, F.lit(STEPS))
    rows = stored(rows.select("doc_id", "size", "text_crc32", "heavy", *(step(c).alias(c) for c in DIMENSIONS), order.alias("order")), "shard-grid")
    room = [max(0, total // shards - x) for x in filled]
    leaves = {0: shards}  # how many shards each node will hold; a node is named by the first of them
    placed = rows.where("heavy is null").withColumn("node", F.lit(0))
    while max(leaves.values()) > 1:
        spans = [r for r in placed.groupBy("node").agg(F.sum("size").alias("total"), *((F.max(c) - F.min(c)).alias(c) for c in DIMENSIONS)).collect()
                 if leaves[r["node"]] > 1]
        if not spans:
            break
        widest = _by_node({r["node"]: max(DIMENSIONS, key=lambda c, r=r: r[c]) for r in spans})
        at = F.coalesce(*(F.when(widest == c, F.col(c)) for c in DIMENSIONS), F.lit(0))
        placed = placed.withColumn("code", at.cast("long") * STEPS * STEPS + F.col("order"))
        below = {n: sum(room[n:n + k // 2]) for n, k in leaves.items()}
        whole = {n: sum(room[n:n + k]) for n, k in leaves.items()}
        cuts = _weighted_medians(placed, {r["node"]: r["total"] * below[r["node"]] // max(1, whole[r["node"]]) for r in spans})
        upper = _by_node({n: n + leaves[n] // 2 for n in cuts})
        # Written, since each node's place depends on the one before several times over.
        placed = stored(placed.withColumn("node", F.when(F.col("code") >= _by_node(cuts), upper).otherwise(F.col("node"))).drop("code"), "shard-nodes")
        leaves = {m: k for n, k in leaves.items() for m, k in ((n, max(1, k // 2)), (n + k // 2, k - k // 2))}
    columns = ["doc_id", "size", "text_crc32"]
    split = placed.select(*columns, F.col("node").alias("shard")).unionByName(
        rows.where("heavy is not null").select(*columns, F.col("heavy").alias("shard")))
    out = numbered(split, "shard", "doc_id", "slot", n)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data: str) -> DataFrame:
    """All documents of a data folder in 16 shards of nearly equal bytes."""
    return split_evenly(table(spark, data, "documents"), 16)
