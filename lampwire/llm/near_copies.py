"""Near copies: documents whose sets of word sequences overlap almost entirely."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwire.llm.common import stored, table
from lampwire.llm.hashing import STEP, Shingles, mixed
from lampwire.operators.joins import broadcast_if_small

#: Documents that share a token before it counts as frequent.
FREQUENT = 20
#: How far apart two frequent tokens of a combination may stand in a document's order.
REACH = 8
#: Documents in a block, and in a bundle of small clusters, that one task compares.
BLOCK_DOCS = 512


def _needed(n: int, percent: int) -> int:
    """Tokens that a set of ``n`` must share with any near copy."""
    return -(-percent * n // 100)


def _prefix(n: int, percent: int) -> int:
    """First tokens, in any fixed order, among which a near copy shares at least one."""
    return n - _needed(n, percent) + 1


def _keys(n: int, tokens: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of a set of ``n`` tokens; ``tokens`` are those that others have too, rare ones first.

    Tokens that no other set has come first in the order, so a set with enough of
    them gets no key.  Within the prefix, each rare token is a key.  Near copies
    that share no rare token share at least ``k`` frequent ones in a prefix that
    is longer by ``k - 1``, so some two of them stand close together in both
    documents: pairs within ``REACH`` are keys.
    """
    unique, first = n - len(tokens), _prefix(n, percent)
    longer = first + max(2, first) - 1
    tokens, counts = tokens[:max(0, longer - unique)].view(np.uint64), counts[:max(0, longer - unique)]
    rare = tokens[:max(0, first - unique)][counts[:max(0, first - unique)] < FREQUENT]
    often = tokens[counts >= FREQUENT]
    reach = len(often) - 1 if len(often) <= 2 * REACH else REACH
    pairs = [mixed(often[:-gap] * STEP + mixed(often[gap:])) for gap in range(1, reach + 1)]
    return np.concatenate([rare, *pairs]).view(np.int64)


def _linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets ``left[i]`` and ``right[j]`` are near copies, from products of 0/1 matrices."""
    used = np.union1d(left, right)
    sizes = np.array([len(sets[i]) for i in used])
    owner = np.repeat(np.arange(len(used)), sizes)
    _, token, counts = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    common = counts[token] > 1
    column = (np.cumsum(counts > 1) - 1)[token[common]]
    owner, order = owner[common], np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    a, b = np.searchsorted(used, left), np.searchsorted(used, right)
    both = np.zeros((len(a), len(b)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        has = np.zeros((len(used), int(column[part][-1]) - low + 1), np.float32)
        has[owner[part], column[part] - low] = 1
        both += has[a] @ has[b].T
    both = both.astype(np.int64)
    return 100 * both >= percent * (sizes[a][:, None] + sizes[b][None, :] - both)


def _forest(ids: np.ndarray, near: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects, one fewer than documents at most."""
    root = {int(i): int(i) for i in np.union1d(left, right)}

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    found = []
    for i, j in zip(*np.nonzero(near), strict=True):
        a, b = top(int(left[i])), top(int(right[j]))
        if a != b:
            root[max(a, b)] = min(a, b)
            found.append((int(ids[left[i]]), int(ids[right[j]])))
    return found


def connected(links: DataFrame) -> DataFrame:
    """``node, root``: which nodes the links ``a, b`` connect; the root is the smallest node.

    In each round every node moves to the neighbour, or itself, that comes first
    in an order drawn for the round; links then join the places moved to.  The
    graph shrinks by a constant share each round until no links are left.
    """
    links = stored(links.where("a != b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    places, turn = nodes.withColumn("place", F.col("node")), 0
    while not links.isEmpty():
        turn += 1
        ways = links.select("a", "b").union(links.select("b", "a"))
        ends = ways.union(ways.select("a", "a"))
        moves = stored(ends.groupBy("a").agg(F.min_by("b", F.xxhash64("b", F.lit(turn))).alias("to")), "moves")
        places = stored(places.join(moves, places["place"] == moves["a"], "left")
                        .select("node", F.coalesce("to", "place").alias("place")), "places")
        step = links.join(moves, "a").select(F.col("to").alias("a"), F.col("b").alias("old"))
        step = step.join(moves.select(F.col("a").alias("old"), F.col("to").alias("b")), "old")
        links = stored(step.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .where("a != b").distinct(), "links")
    roots = places.groupBy("place").agg(F.min("node").alias("root"))
    return places.join(roots, "place").select("node", "root")


def _candidates(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sets of all documents that have enough tokens in common with others to have a near copy.

    Looks only at the tokens with the smallest hashes: near copies share a known
    number of these.  Of documents with equal sets, the first is taken.
    """
    tokens = sets.select("doc_id", "needed", "mark1", F.explode("prefix").alias("token"))
    shared = (tokens.groupBy("token").agg(F.min("mark1").alias("low"), F.max("mark1").alias("high"))
              .where("low != high").select("token"))
    alive = (tokens.join(shared, "token", "left_semi").groupBy("doc_id", "needed").agg(F.count(F.lit(1)).alias("n"))
             .where("n >= needed").select("doc_id"))
    first = sets.where("n_shingles > 0").groupBy("mark1", "mark2").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    return docs.join(broadcast_if_small(stored(alive.join(first, "doc_id"), "candidates")), "doc_id")


def near_copies(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Group documents that are linked, directly or through others, as near copies.

    A document's set holds its distinct sequences of ``words`` words, in lower case
    for A-Z; a shorter text is one sequence.  Two documents link when their sets
    have at least ``percent`` per cent of all their sequences in common.  A null or
    blank text has an empty set and no links.  Needs ``doc_id, text``.

    Documents with equal sets are represented by one.  Those that could have a
    near copy are indexed by rare tokens and by combinations of frequent ones;
    sharing a key puts them into a cluster.  Clusters are compared in blocks, so
    that no list of pairs arises and a large cluster spreads over many tasks.
    Every link within a cluster is decided exactly, from 64-bit hashes.

    Returns ``doc_id, n_shingles, component_id``.
    """
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(words)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                own = shingles.of(text)
                n, first = len(own), _prefix(len(own), percent)
                marks = own.sum(), mixed(own + STEP).sum()
                rows.append((doc_id, n, *(int(np.uint64(m).view(np.int64)) for m in marks),
                             _prefix(_needed(n, percent), percent), own[:2 * first - 1].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "mark1", "mark2", "needed", "prefix"])

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(words)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "tokens": [shingles.of(t).view(np.int64) for t in batch["text"]]})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "keys": [
                _keys(n, tokens, counts, percent)
                for n, tokens, counts in zip(batch["n"], batch["tokens"], batch["counts"], strict=True)]})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found, ids = [], rows["doc_id"].to_numpy()
        sets = rows["tokens"].tolist()
        for at in rows.groupby("cluster").indices.values():
            sides = rows["block"].to_numpy()[at]
            left, right = at[sides == rows["low"].iloc[0]], at[sides == rows["high"].iloc[0]]
            if len(left) and len(right):
                found += _forest(ids, _linked(sets, left, right, percent), left, right)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    docs = docs.select("doc_id", "text")
    sets = stored(docs.mapInPandas(profile, "doc_id long, n_shingles long, mark1 long, mark2 long, needed long, prefix array<long>"),
                  "sets")
    chosen = stored(_candidates(docs, sets, percent).mapInPandas(full, "doc_id long, tokens array<long>"), "tokens")

    tokens = chosen.select("doc_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count")).where("count > 1")
    shared = tokens.join(counts, "token").groupBy("doc_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("count", "token"))).alias("shared")).select(
        "doc_id", "n", F.col("shared.token").alias("tokens"), F.col("shared.count").alias("counts"))
    keys = stored(shared.mapInPandas(index, "doc_id long, keys array<long>").select("doc_id", F.explode("keys").alias("key")), "keys")
    first = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a != last")
    clusters = connected(keys.join(first, "key").select("a", F.col("doc_id").alias("b")))

    sizes = clusters.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).alias("blocks"))
    bundles = max(1, clusters.count() // BLOCK_DOCS)
    placed = (clusters.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select(F.col("node").alias("doc_id"), F.col("root").alias("cluster"), "block",
                      F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      F.when(F.col("blocks") > 1, F.col("root")).otherwise(-1 - F.pmod(F.xxhash64("root"), F.lit(bundles))).alias("bundle")))
    links = placed.join(chosen, "doc_id").groupBy("bundle", "low", "high").applyInPandas(compare, "a long, b long")
    groups = connected(links)

    same = sets.where("n_shingles > 0").groupBy("mark1", "mark2").agg(F.min("doc_id").alias("first"))
    named = same.join(groups, same["first"] == groups["node"], "left").select(
        "mark1", "mark2", F.coalesce("root", "first").alias("component_id"))
    marked = sets.select("doc_id", "n_shingles", *(F.when(F.col("n_shingles") > 0, F.col(c)).alias(c) for c in ("mark1", "mark2")))
    return marked.join(named, ["mark1", "mark2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, data: str) -> DataFrame:
    """Near copies among all documents of a data folder, by four-word sequences at 85 per cent."""
    return near_copies(table(spark, data, "documents"))
