"""Delivery reconciliation: commands sent against what devices logged receiving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwire.functions.time import millis_between, utc_day, whole_millis_between
from lampwire.operators.sequence import counted_percentiles, exact_percentiles, materialized


def receipts_by_message(receipts: DataFrame) -> DataFrame:
    """Receipt count and first receipt time per msg_id (partial aggregate; ids are near-unique)."""
    return (receipts.groupBy("msg_id")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at")))


def latencies(sent: DataFrame, receipts: DataFrame) -> DataFrame:
    """Received sent messages with their latency to first receipt, in milliseconds."""
    got = receipts_by_message(receipts).select("msg_id", "first_received_at")
    return (sent.select("msg_id", "entry_topic", "device_id", "timestamp")
            .join(got, "msg_id")
            .select("msg_id", "entry_topic", "device_id",
                    millis_between(F.col("first_received_at"), F.col("timestamp")).alias("latency_ms"), utc_day("timestamp").alias("day")))


def latency_trend(sent: DataFrame, receipts: DataFrame) -> DataFrame:
    """Exact latency percentiles per entry topic and day on which the messages were stamped."""
    found = counted_percentiles(latencies(sent, receipts), ["entry_topic", "day"], "latency_ms", {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99})
    return found.select(F.col("entry_topic").alias("topic"), "day", F.col("count").alias("received"), "p50_ms", "p90_ms", "p99_ms")


def delivery_report(sent: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per entry topic: sent, received, lost, duplicated, unexpected receipts, p50/p99 latency.

    One full outer join of sent messages with per-message receipt summaries
    (both sides keyed by a unique msg_id, so no hot key), then a partial
    aggregate per topic.  Percentiles are exact with linear interpolation,
    ranked by the skew-safe scan rather than by collecting a topic's values.
    """
    per_msg = receipts_by_message(receipts)
    s = sent.select("msg_id", F.col("entry_topic").alias("topic"), "timestamp")
    # the join feeds both the counts and the percentile ranks: checkpoint it once
    joined = materialized(s.join(per_msg, "msg_id", "full_outer"))
    is_sent = F.col("timestamp").isNotNull() | F.col("topic").isNotNull()
    counts = joined.groupBy(F.when(is_sent, F.col("topic")).alias("topic")).agg(
        F.count_if(is_sent).alias("sent"),
        F.count_if(is_sent & (F.col("receipts") >= 1)).alias("received"),
        F.count_if(is_sent & F.col("receipts").isNull()).alias("lost"),
        F.count_if(is_sent & (F.col("receipts") >= 2)).alias("duplicated"),
        F.coalesce(F.sum(F.when(~is_sent, F.col("receipts"))), F.lit(0)).cast("long").alias("unexpected"))
    lat = (joined.where(is_sent & F.col("receipts").isNotNull())
           .select("topic", millis_between(F.col("first_received_at"), F.col("timestamp")).alias("latency_ms")))
    pct = exact_percentiles(lat, ["topic"], "latency_ms", {"p50_ms": 0.5, "p99_ms": 0.99}, materialize=False, fixed_groups=True)
    pct = pct.select(F.col("topic").alias("_pt"), "p50_ms", "p99_ms")
    return (counts.join(pct, counts.topic.eqNullSafe(pct._pt), "left")
            .select("topic", "sent", "received", "lost", "duplicated", "unexpected", "p50_ms", "p99_ms"))


def lost_commands(sent: DataFrame, receipts: DataFrame) -> DataFrame:
    """Sent messages with no receipt at all (anti join on the exact msg_id)."""
    got = receipts.select("msg_id").distinct()
    return (sent.join(got, "msg_id", "left_anti")
            .select("msg_id", "entry_topic", "device_id", "timestamp", "value"))


def duplicate_deliveries(receipts: DataFrame) -> DataFrame:
    """Messages logged as received two or more times, with the first-to-last spread."""
    return (receipts_by_message(receipts).where(F.col("receipts") >= 2)
            .select("msg_id", "receipts", "first_received_at", "last_received_at",
                    whole_millis_between(F.col("last_received_at"), F.col("first_received_at")).alias("spread_ms")))


def latency_by_device(sent: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per device: received messages, exact p50/p99 and the worst latency."""
    lat = materialized(latencies(sent, receipts).where(F.col("device_id").isNotNull()))
    pct = exact_percentiles(lat, ["device_id"], "latency_ms", {"p50_ms": 0.5, "p99_ms": 0.99}, materialize=False)
    worst = lat.groupBy(F.col("device_id").alias("_d")).agg(F.max("latency_ms").alias("max_ms"))
    return (pct.join(worst, pct.device_id == worst._d)
            .select("device_id", F.col("count").alias("received"), "p50_ms", "p99_ms", "max_ms"))


def approx_latency(sent: DataFrame, receipts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Latency percentiles per entry topic from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and task and
    merges them; with ``accuracy`` 10,000 the rank error is at most 0.01% of
    the count, and every returned value is an observed latency.
    """
    lat = latencies(sent, receipts)
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (lat.groupBy(F.col("entry_topic").alias("topic"))
            .agg(F.count(F.lit(1)).alias("received"), q.alias("_q"))
            .select("topic", "received", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                    F.col("_q")[2].alias("p99_ms")))
