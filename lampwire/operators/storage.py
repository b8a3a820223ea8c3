"""What the broker stores: records and bytes that each topic holds under its retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampwire import schemas
from lampwire.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, from_micros, micros
from lampwire.operators.joins import broadcast_if_small
from lampwire.operators.records import POSITION, distinct_records
from lampwire.operators.routing import value_after_strip


def stored_sizes(records: DataFrame) -> DataFrame:
    """``topic, timestamp, bytes`` of every record and routed copy; payloads are measured where they are read.

    Topics of the router's chain hold what enters on them or before them, stripped from
    the third hop on; other topics hold their own records.
    """
    chain = list(schemas.CHAIN)
    place = F.coalesce(F.array_position(F.array(*map(F.lit, chain)), F.col("topic")), F.lit(0)).cast("int")
    rows = distinct_records(records.select(*POSITION, "timestamp", F.octet_length("value").alias("own"),
                                           F.octet_length(value_after_strip()).alias("late")))
    copies = F.array(*[F.struct(F.lit(t).alias("topic"), F.col("own" if i < schemas.STRIP_HOP_INDEX else "late").alias("bytes"))
                       for i, t in enumerate(chain)])
    own = F.array(F.struct("topic", F.col("own").alias("bytes")))
    held = F.when(place == 0, own).otherwise(F.slice(copies, F.greatest(place, F.lit(1)), len(chain)))
    return rows.select("timestamp", F.inline(held))


def storage_daily(sizes: DataFrame, declared: DataFrame, default_hours: int = 168) -> DataFrame:
    """Records and bytes of each topic at every midnight at which it holds any.

    A record is added at the first midnight after its time and subtracted at the
    first one that its topic's retention no longer reaches.  These changes are summed
    up per topic and midnight, and a running sum fills the days between them; no record is repeated for its days.
    """
    hours = broadcast_if_small(declared.select("topic", F.col("retention_hours").cast("long").alias("_hours")))
    at = micros("timestamp")
    kept = F.coalesce("_hours", F.lit(default_hours)) * MICROS_PER_HOUR
    # days and retentions are whole hours, so records of one hour come and go together
    spans = (sizes.groupBy("topic", F.floor(at / F.lit(MICROS_PER_HOUR)).alias("_hour"))
             .agg(F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).join(hours, "topic", "left"))
    start = F.col("_hour") * MICROS_PER_HOUR
    first, last = (F.floor(x / F.lit(MICROS_PER_DAY)) + 1 for x in (start, start + kept))
    changes = spans.select("topic", F.inline(F.array(F.struct(first.alias("day"), "records", "bytes"),
                                                     F.struct(last.alias("day"), (-F.col("records")).alias("records"), (-F.col("bytes")).alias("bytes")))))
    order = Window.partitionBy("topic").orderBy("day")
    sums = (changes.groupBy("topic", "day").agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"))
            .select("topic", "day", F.lead("day").over(order).alias("_next"), *[F.sum(c).over(order).alias(c) for c in ("records", "bytes")]))
    day = F.explode(F.sequence("day", F.col("_next") - 1)).alias("day")
    return (sums.where("records > 0").select("topic", "records", "bytes", day)
            .select("topic", from_micros(F.col("day") * MICROS_PER_DAY).alias("as_of"), "records", "bytes"))
