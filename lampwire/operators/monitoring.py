"""Operations reports over the landed records: offsets, traffic, skew, lateness, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampwire.functions.text import utf8_length
from lampwire.functions.time import utc_hour, whole_millis_between
from lampwire.operators.records import POSITION, distinct_records, msg_id
from lampwire.operators.sequence import running_scan


def topic_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: lowest offset, highest offset plus one, and distinct record count."""
    return (distinct_records(records.select(*POSITION))
            .groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"),
                 F.count(F.lit(1)).alias("n")))


def topic_hourly_traffic(records: DataFrame) -> DataFrame:
    """Records, null values and payload bytes per topic and producer-time hour."""
    recs = distinct_records(records.select(*POSITION, "timestamp", utf8_length(F.col("value")).alias("size")))
    return (recs.groupBy("topic", utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("size").isNull()).alias("null_values"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes")))


def partition_skew(records: DataFrame) -> DataFrame:
    """How evenly each topic spreads over its partitions: count, share and ratio to the mean.

    The per-topic totals come from a window over the (topic, partition)
    counts -- a table with one row per broker partition, never the records.
    """
    counts = (distinct_records(records.select(*POSITION))
              .groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("topic")
    total = F.sum("n").over(w)
    parts = F.count(F.lit(1)).over(w)
    return counts.select("topic", "partition", "n", (F.col("n") / total).alias("share"),
                         (F.col("n") / (total / parts)).alias("ratio"))


def late_records(records: DataFrame) -> DataFrame:
    """Records stamped earlier than some record before them (by offset) in their partition.

    ``prior_max`` -- the latest timestamp at lower offsets -- is a running
    maximum per (topic, partition).  A broker partition is one huge ordered
    sequence, so it comes from the skew-safe ``running_scan`` rather than a
    window that would put the whole partition into one task.
    """
    recs = distinct_records(records.select(*POSITION, "timestamp"))
    scanned = running_scan(recs, ["topic", "partition"], ["offset"], max_before={"prior_max": "timestamp"})
    return (scanned.where(F.col("timestamp") < F.col("prior_max"))
            .select(msg_id().alias("msg_id"), "topic", "partition", "offset", "timestamp",
                    whole_millis_between(F.col("prior_max"), F.col("timestamp")).alias("lateness_ms")))


def topic_audit(records: DataFrame, declared: DataFrame) -> DataFrame:
    """Declared topics against topics with traffic: 'ok', 'unused' or 'undeclared'."""
    traffic = (distinct_records(records.select(*POSITION))
               .groupBy("topic").agg(F.count(F.lit(1)).alias("n")))
    decl = declared.select(F.col("topic").alias("_dt")).distinct().withColumn("_declared", F.lit(True))
    joined = traffic.join(decl, traffic.topic == decl._dt, "full_outer")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    declared_flag = F.coalesce(F.col("_declared"), F.lit(False))
    status = (F.when(~declared_flag, F.lit("undeclared"))
               .when(n > 0, F.lit("ok")).otherwise(F.lit("unused")))
    return joined.select(F.coalesce(F.col("topic"), F.col("_dt")).alias("topic"), n.alias("n"),
                         status.alias("status"))
