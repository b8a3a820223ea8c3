"""Broker record identity: message ids, landed-copy removal and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampwire.functions.time import utc_timestamp

POSITION = ["topic", "partition", "offset"]


def msg_id(topic: Column | str = "topic", partition: Column | str = "partition",
           offset: Column | str = "offset") -> Column:
    """``topic:partition:offset`` -- the id a message keeps along every hop."""
    return F.concat_ws(":", F.col(topic) if isinstance(topic, str) else topic,
                       (F.col(partition) if isinstance(partition, str) else partition).cast("string"),
                       (F.col(offset) if isinstance(offset, str) else offset).cast("string"))


def distinct_records(records: DataFrame, spread_copies: bool = False) -> DataFrame:
    """One row per broker position (topic, partition, offset).

    Landed copies are whole-row repeats, so in batch this is ``distinct`` over
    the selected columns: a hash aggregate keyed by the row (no sort, unlike
    keeping the first of each position), combined map-side so repeats collapse
    before the shuffle; positions are near-unique, so no key is hot.  On a
    stream it is a deduplication on the position, one state entry each.

    A stream has no map-side combining, so a record landed very many times in
    one micro-batch sends all its copies to one task.  ``spread_copies`` adds
    a first deduplication per (position, input partition), which spreads such
    copies over many tasks and passes at most one per input partition on to
    the exact deduplication by position; it costs a second shuffle and state
    entry per record, so it is meant for sources known to repeat records in
    bulk.
    """
    if records.isStreaming:
        if spread_copies:
            salted = records.withColumn("_source_part", F.spark_partition_id())
            records = salted.dropDuplicates([*POSITION, "_source_part"]).drop("_source_part")
        return records.dropDuplicates(POSITION)
    return records.distinct()


def dedupe_records(records: DataFrame) -> DataFrame:
    """Distinct records with the number of landed copies of each position."""
    cols = [*POSITION, "timestamp", "key", "value", "device_id"]
    return records.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(*cols, "copies")


def expire_records(records: DataFrame, as_of: dt.datetime | str = "2024-03-31 00:00:00",
                   hours: int = 168) -> DataFrame:
    """Keep records whose own timestamp is at or after ``as_of - hours``.

    A plain row filter (pushed into the Parquet scan); copies and late rows
    are judged one by one.
    """
    cutoff = F.timestamp_add("HOUR", F.lit(-int(hours)), utc_timestamp(as_of))
    return records.where(F.col("timestamp") >= cutoff)


def project_once(df: DataFrame, *cols) -> DataFrame:
    """``select(*cols)`` that later filters cannot see through.

    Catalyst pushes a filter below a projection by copying the aliased
    expressions into the condition, so filtering on an expensive computed
    column (a parsed payload, say) would evaluate it twice.  Projecting
    through a one-element ``inline`` keeps the filter above the computation;
    the generator is code-generated and adds no shuffle.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))
