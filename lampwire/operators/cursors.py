"""Consumer positions: latest committed cursors, lag, pending records and next reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampwire.functions.time import utc_day
from lampwire.operators.joins import broadcast_if_small
from lampwire.operators.records import POSITION, distinct_records, msg_id
from lampwire.operators.sequence import materialized, running_scan

CURSOR_KEY = ["group_id", "topic", "partition"]


def latest_cursors(commits: DataFrame) -> DataFrame:
    """Each (group, topic, partition)'s current position: its latest commit.

    Latest by committed_at, then the larger offset.  One partial aggregate
    (``max_by`` on a struct), so a busy group's many commits reduce map-side.
    """
    distinct = commits.select(*CURSOR_KEY, "committed_offset", "committed_at").distinct()
    return (distinct.groupBy(*CURSOR_KEY)
            .agg(F.max(F.struct("committed_at", "committed_offset")).alias("_l"),
                 F.count(F.lit(1)).alias("commits"))
            .select(*CURSOR_KEY, F.col("_l.committed_offset").alias("committed_offset"),
                    F.col("_l.committed_at").alias("committed_at"), "commits"))


def _partition_records(records: DataFrame) -> DataFrame:
    return distinct_records(records.select(*POSITION))


def pending_records(records: DataFrame, cursors: DataFrame) -> DataFrame:
    """Records each cursor will read on restart: offset at or above its committed offset.

    An equi-join on (topic, partition) plus a range condition.  The join key
    has few values (one per broker partition), so a shuffle join would send a
    whole partition's records to one task; the cursor table -- one row per
    group and partition -- is broadcast after a size check instead.
    """
    recs = _partition_records(records)
    cur = _cursor_side(cursors)
    joined = recs.join(cur, (recs["topic"] == cur._ct) & (recs["partition"] == cur._cp)
                       & (recs["offset"] >= cur.committed_offset))
    return joined.select("group_id", msg_id().alias("msg_id"), "topic", "partition", "offset")


def _cursor_side(cursors: DataFrame) -> DataFrame:
    return broadcast_if_small(cursors.select("group_id", F.col("topic").alias("_ct"), F.col("partition").alias("_cp"),
                         "committed_offset"))


def consumer_lag(records: DataFrame, cursors: DataFrame) -> DataFrame:
    """Unread records behind each cursor, counted (offsets may skip numbers).

    The cursors of a partition cut its offsets into steps.  Records are counted
    per step, which combines map-side, and a cursor's lag is the sum of the steps from its own
    on.  So no record is repeated for the groups that read it.
    """
    place = ["topic", "partition"]
    cuts = broadcast_if_small(cursors.groupBy(*place).agg(F.sort_array(F.collect_set("committed_offset")).alias("_cuts")))
    step = F.size(F.filter("_cuts", lambda cut: cut <= F.col("offset"))).alias("_step")
    counts = _partition_records(records).join(cuts, place).groupBy(*place, step).agg(F.count(F.lit(1)).alias("_n"))
    steps = counts.groupBy(*place).agg(F.collect_list(F.struct("_step", "_n")).alias("_steps"))
    own = F.array_position("_cuts", F.col("committed_offset"))
    unread = F.aggregate(F.filter("_steps", lambda x: x["_step"] >= own), F.lit(0).cast("long"), lambda total, x: total + x["_n"])
    return (cursors.join(cuts, place).join(steps, place, "left")
            .select(*CURSOR_KEY, "committed_offset", F.coalesce(unread, F.lit(0)).cast("long").alias("lag")))


def lag_history(records: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group was behind on each day: commits, the largest lag and that of the day's last commit.

    A commit's lag is the number of records from its offset up to the highest
    one sent by then.  Two scans over records and commits together give it as
    a difference of ranks: by offset, how many records lie below each record and each commit; by
    time, the highest rank among the records sent so far.  No record is ever joined to a commit.
    """
    sent = distinct_records(records.select(*POSITION, "timestamp")).select(
        "topic", "partition", F.col("offset").alias("_at"), F.lit(1).alias("_record"), F.col("timestamp").alias("_time"))
    made = commits.select(*CURSOR_KEY, "committed_offset", "committed_at").distinct().select(
        "topic", "partition", F.col("committed_offset").alias("_at"), F.lit(0).alias("_record"), F.col("committed_at").alias("_time"), "group_id")
    ranked = running_scan(sent.unionByName(made, allowMissingColumns=True), ["topic", "partition"], ["_at", "_record", "_time"],
                          sum_before={"_below": "_record"})
    # records sent at the very time of a commit come before it
    ranked = ranked.select("*", (1 - F.col("_record")).alias("_commit"), F.when(F.col("_record") == 1, F.col("_below") + 1).alias("_rank"))
    headed = running_scan(ranked, ["topic", "partition"], ["_time", "_commit"], max_before={"_head": "_rank"}).where("_record = 0")
    lag = F.greatest(F.coalesce("_head", F.lit(0)) - F.col("_below"), F.lit(0))
    return (headed.select(*CURSOR_KEY, utc_day("_time").alias("day"), F.struct("_time", "_at").alias("_order"), lag.cast("long").alias("lag"))
            .groupBy(*CURSOR_KEY, "day")
            .agg(F.count(F.lit(1)).alias("commits"), F.max("lag").alias("max_lag"), F.max_by("lag", "_order").alias("last_lag")))


def next_messages(records: DataFrame, cursors: DataFrame, n: int = 1) -> DataFrame:
    """The next ``n`` records of every cursor at once (lowest offsets at or above its position).

    Positions alone are ranked, and each task passes on at most ``n`` of a cursor; payloads are
    fetched for the records returned.
    """
    w = Window.partitionBy(*CURSOR_KEY).orderBy("offset")
    ranked = (pending_records(records, cursors).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
              .select(*CURSOR_KEY, F.col("rank").cast("int").alias("rank"), "offset"))
    found = materialized(ranked)
    payloads = distinct_records(records.select(*POSITION, "timestamp", "value").join(
        broadcast_if_small(found.select(*POSITION).distinct()), POSITION, "left_semi"))
    return found.join(payloads, POSITION).select(*CURSOR_KEY, "rank", "offset", "timestamp", "value")
