"""Skew-safe ordered scans: positions, last-seen values and running maxima per key.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key into one
task.  On the bus one device or one broker partition can hold a third of all
rows, so per-key sequences are computed as a two-level prefix scan:

1. count rows per key (a partial aggregate); keys with more than
   ``rows_per_piece`` rows are hot;
2. for hot keys only, approximate quantiles of the first order column cut the
   key's sequence into contiguous pieces of roughly ``rows_per_piece`` rows
   (the split table has one row per hot key -- at most N / rows_per_piece,
   counted by the same small job -- and is broadcast when within the limit);
3. windows run per (key, piece), so no task holds more than about one piece;
4. each hot piece is summarised (count, last non-null value, maximum), a
   small window over those summaries gives what earlier pieces carry into
   each piece, and the carries join back on (key, piece).

Pieces are defined by the data, not by partition ids or sampling, so every
consumer of the plan and every task retry sees the same pieces.  Only
built-in window and aggregate functions are used.  Splitting needs a numeric
or temporal first order column, and cannot divide a run of rows that share
one value of it (such a run stays in one piece).
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampwire.functions.time import micros
from lampwire.operators.joins import BROADCAST_ROW_LIMIT

PIECE = "_piece"
ROWS_PER_PIECE_CONF = "lampwire.scan.rowsPerPiece"
DEFAULT_ROWS_PER_PIECE = 2_000_000
MAX_PIECES = 20_000


def _sortable_number(df: DataFrame, name: str) -> Column:
    """A numeric column ordered like ``name`` (timestamps as epoch microseconds)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return micros(name)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(name))
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(name)).cast("long")
    if isinstance(dtype, T.NumericType):
        return F.col(name)
    return None


def _null_safe_on(left_keys: list[str], right_prefix: str) -> Column:
    cond = None
    for k in left_keys:
        c = F.col(k).eqNullSafe(F.col(f"{right_prefix}{k}"))
        cond = c if cond is None else cond & c
    return cond


def _with_pieces(df: DataFrame, keys: list[str], order: list[str],
                 rows_per_piece: int) -> tuple[DataFrame, int]:
    """Add ``_piece`` (0 for ordinary keys, contiguous ranges of the first order
    column for hot keys) and ``_hot``.  Returns the rows and an upper bound on
    the number of (hot key, piece) pairs, 0 when no key is hot.

    One small job finds the largest key and the number of hot keys; every
    table joined back afterwards is then of known size.
    """
    num = _sortable_number(df, order[0])
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
              .where(F.col("_cnt") > rows_per_piece))
    largest, n_hot = counts.agg(F.max("_cnt"), F.count(F.lit(1))).first()
    if largest is None or num is None:
        return df.withColumn(PIECE, F.lit(0)).withColumn("_hot", F.lit(False)), 0
    pieces = min(MAX_PIECES, math.ceil(largest / rows_per_piece))
    fractions = [i / pieces for i in range(1, pieces)]
    accuracy = max(10_000, 20 * pieces)
    small = n_hot <= BROADCAST_ROW_LIMIT
    hot = counts.select(*[F.col(k).alias(f"_h_{k}") for k in keys])
    hot_rows = df.join(F.broadcast(hot) if small else hot, _null_safe_on(keys, "_h_"), "left_semi")
    splits = (hot_rows.groupBy(*keys)
              .agg(F.percentile_approx(num, fractions, accuracy).alias("_splits"))
              .select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_splits"))
    joined = df.join(F.broadcast(splits) if small else splits, _null_safe_on(keys, "_s_"), "left")
    piece = F.coalesce(F.size(F.filter(F.col("_splits"), lambda s: s <= num)), F.lit(0))
    return (joined.withColumn(PIECE, piece).withColumn("_hot", F.col("_splits").isNotNull())
            .drop("_splits", *[f"_s_{k}" for k in keys])), n_hot * pieces


def materialized(df: DataFrame, materialize: bool | None = None) -> DataFrame:
    """``df`` checkpointed into the session's checkpoint folder (reliable, lineage cut).

    ``materialize=None`` checkpoints only when a checkpoint folder is set.
    """
    if materialize is None:
        materialize = bool(df.sparkSession.sparkContext.getCheckpointDir())
    return df.checkpoint(eager=True) if materialize else df


def running_scan(df: DataFrame, keys: list[str], order: list[str],
                 last_before: dict[str, str] | None = None,
                 max_before: dict[str, str] | None = None,
                 sum_before: dict[str, str] | None = None,
                 seq_col: str | None = None,
                 rows_per_piece: int | None = None,
                 materialize: bool | None = None) -> DataFrame:
    """Add per-key running columns in ``order`` (ascending, unique within a key).

    * ``seq_col``: 1-based position of the row within its key;
    * ``last_before[out] = src``: the last non-null ``src`` of strictly earlier rows;
    * ``max_before[out] = src``: the largest ``src`` of strictly earlier rows;
    * ``sum_before[out] = src``: the sum of ``src`` over strictly earlier rows, 0 if there are none.

    Null keys form a key of their own.  ``rows_per_piece`` (default from the
    ``lampwire.scan.rowsPerPiece`` setting) bounds the rows one window task
    handles for a single key.  The input is read twice (sizing, then the
    scan); with ``materialize`` (the default when the session has a
    checkpoint folder) it is first checkpointed there, so the upstream work
    -- scanning and parsing the landed tables -- runs once.
    """
    last_before = dict(last_before or {})
    max_before = dict(max_before or {})
    sum_before = dict(sum_before or {})
    spark = df.sparkSession
    if rows_per_piece is None:
        rows_per_piece = int(spark.conf.get(ROWS_PER_PIECE_CONF, str(DEFAULT_ROWS_PER_PIECE)))
    base_cols = df.columns
    df = materialized(df, materialize)
    rows, hot_pieces = _with_pieces(df, keys, order, rows_per_piece)
    any_hot = hot_pieces > 0

    w = Window.partitionBy(*keys, PIECE).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = [F.col(c) for c in base_cols] + [F.col(PIECE)]
    local_cols.append(F.row_number().over(w).alias("_lseq"))
    for out_col, src in last_before.items():
        local_cols.append(F.last(src, ignorenulls=True).over(before).alias(out_col))
    for out_col, src in max_before.items():
        local_cols.append(F.max(src).over(before).alias(out_col))
    for out_col, src in sum_before.items():
        local_cols.append(F.coalesce(F.sum(src).over(before), F.lit(0)).alias(out_col))
    local = rows.select(*local_cols)
    if not any_hot:
        return local.select(*[F.col(c) for c in base_cols],
                            *([F.col("_lseq").cast("long").alias(seq_col)] if seq_col else []),
                            *[F.col(o) for o in (*last_before, *max_before, *sum_before)])

    order_struct = F.struct(*[F.col(c) for c in order])
    aggs = [F.count(F.lit(1)).alias("_n")]
    for out_col, src in last_before.items():
        aggs.append(F.max_by(F.col(src), F.when(F.col(src).isNotNull(), order_struct)).alias(f"_v_{out_col}"))
    for out_col, src in max_before.items():
        aggs.append(F.max(F.col(src)).alias(f"_v_{out_col}"))
    for out_col, src in sum_before.items():
        aggs.append(F.sum(F.col(src)).alias(f"_v_{out_col}"))
    summary = rows.where(F.col("_hot")).groupBy(*keys, PIECE).agg(*aggs)
    pw = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.sum("_n").over(pw).alias("_carry_n")]
    for out_col in last_before:
        carry_cols.append(F.last(f"_v_{out_col}", ignorenulls=True).over(pw).alias(f"_c_{out_col}"))
    for out_col in max_before:
        carry_cols.append(F.max(f"_v_{out_col}").over(pw).alias(f"_c_{out_col}"))
    for out_col in sum_before:
        carry_cols.append(F.sum(f"_v_{out_col}").over(pw).alias(f"_c_{out_col}"))
    carry = (summary.select(*keys, PIECE, *carry_cols).where(F.col(PIECE) > 0)
             .select(*[F.col(c).alias(f"_k_{c}") for c in [*keys, PIECE]],
                     "_carry_n", *[f"_c_{o}" for o in (*last_before, *max_before, *sum_before)]))
    cond = _null_safe_on([*keys, PIECE], "_k_")
    # at most one carry row per hot piece, a count known from the first job
    joined = local.join(F.broadcast(carry) if hot_pieces <= BROADCAST_ROW_LIMIT else carry, cond, "left")

    result = [F.col(c) for c in base_cols]
    if seq_col:
        result.append((F.col("_lseq") + F.coalesce(F.col("_carry_n"), F.lit(0))).cast("long").alias(seq_col))
    for out_col in last_before:
        result.append(F.coalesce(F.col(out_col), F.col(f"_c_{out_col}")).alias(out_col))
    for out_col in max_before:
        result.append(F.greatest(F.col(out_col), F.col(f"_c_{out_col}")).alias(out_col))
    for out_col in sum_before:
        result.append((F.col(out_col) + F.coalesce(F.col(f"_c_{out_col}"), F.lit(0))).alias(out_col))
    return joined.select(*result)


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      percentiles: dict[str, float], rows_per_piece: int | None = None,
                      materialize: bool | None = None, fixed_groups: bool = False) -> DataFrame:
    """Exact percentiles with linear interpolation between closest ranks, per group.

    Position ``p * (count - 1)`` in ascending order, interpolated between the
    neighbouring ranks.  Ranks come from ``running_scan``, so no group is
    gathered into a single task; only the rows at the target ranks survive
    to the final aggregate.  Null values are ignored.  With ``fixed_groups``,
    for groups whose number does not grow with the data (such as the router's topics), their
    sizes are read first and stand in the plan, so the ranked rows are not shuffled again to meet them.
    """
    vals = materialized(df.where(F.col(value_col).isNotNull()).select(*group_cols, value_col), materialize)
    ranked = running_scan(vals, group_cols, [value_col], seq_col="_rank", rows_per_piece=rows_per_piece,
                          materialize=False)
    counts = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_cnt"))
    if fixed_groups:
        sizes = [F.when(reduce(and_, [F.col(g).eqNullSafe(F.lit(row[g])) for g in group_cols]), F.lit(row["_cnt"]))
                 for row in counts.collect()]
        with_n = ranked.withColumn("_cnt", F.coalesce(*sizes, F.lit(None).cast("long")))
    else:
        renamed = counts.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], "_cnt")
        # one row per group: adaptive execution broadcasts it when small and
        # splits skewed partitions of the ranked side otherwise
        with_n = ranked.join(renamed, _null_safe_on(group_cols, "_g_"), "inner").drop(*[f"_g_{g}" for g in group_cols])

    def position(p):
        return F.lit(float(p)) * (F.col("_cnt") - 1)

    def lo_rank(p):
        return F.floor(position(p)).cast("long") + 1

    def hi_rank(p):
        return F.ceil(position(p)).cast("long") + 1

    needed = F.lit(False)
    for p in percentiles.values():
        needed = needed | (F.col("_rank") == lo_rank(p)) | (F.col("_rank") == hi_rank(p))
    value = F.col(value_col).cast("double")
    aggs = [F.first("_cnt").alias("_cnt")]
    for name, p in percentiles.items():
        aggs.append(F.max(F.when(F.col("_rank") == lo_rank(p), value)).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(F.col("_rank") == hi_rank(p), value)).alias(f"_hi_{name}"))
    found = with_n.where(needed)
    if fixed_groups:
        # two rows per percentile and group at most: summing them up elsewhere
        # keeps the aggregate's memory out of the tasks that sort for the ranks
        found = found.repartition(1)
    out = found.groupBy(*group_cols).agg(*aggs)
    cols = [*group_cols, F.col("_cnt").alias("count")]
    for name, p in percentiles.items():
        frac = position(p) - F.floor(position(p))
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        cols.append((lo + (hi - lo) * frac).alias(name))
    return out.select(*cols)


def counted_percentiles(df: DataFrame, group_cols: list[str], value_col: str, percentiles: dict[str, float]) -> DataFrame:
    """``exact_percentiles`` for values that repeat: equal values are counted first, so no row gets a rank.

    The running sum of the counts tells which ranks a value takes.  Many equal
    values are one row, however common they are.
    """
    counted = materialized(df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n")))
    totals = counted.groupBy(*group_cols).agg(F.sum("_n").alias("_total")).select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], "_total")
    placed = (running_scan(counted, group_cols, [value_col], sum_before={"_below": "_n"}, materialize=False)
              .join(totals, _null_safe_on(group_cols, "_g_")))
    places = {name: F.lit(float(p)) * (F.col("_total") - 1) for name, p in percentiles.items()}

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_n")), F.col(value_col).cast("double")))

    found = placed.groupBy(*group_cols).agg(F.first("_total").alias("_total"), *[
        x for name, place in places.items() for x in (at(F.floor(place)).alias(f"_lo_{name}"), at(F.ceil(place)).alias(f"_hi_{name}"))])
    return found.select(*group_cols, F.col("_total").alias("count"), *[
        (F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")) * (place - F.floor(place))).alias(name)
        for name, place in places.items()])
