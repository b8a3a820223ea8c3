"""Sketch-based estimates: distinct devices, heavy hitters and size quantiles.

Each is a single aggregate whose per-task state is a fixed-size sketch
(HyperLogLog++, frequent-items, or a quantile summary) merged across tasks,
so memory does not grow with the number of rows or distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwire.functions.text import utf8_length
from lampwire.operators.records import POSITION, distinct_records


def distinct_devices(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: exact row count and an HLL++ estimate of distinct non-null devices.

    With a relative standard deviation of 1%, estimates stay well inside 5%.
    Repeated rows do not change a distinct count, so no deduplication is needed.
    """
    return (records.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("device_id", rsd).cast("double").alias("devices")))


def heavy_devices(light_rows: DataFrame, k: int = 10, max_items_tracked: int = 10_000) -> DataFrame:
    """The ``k`` devices receiving the most commands, from a frequent-items sketch.

    The sketch tracks ``max_items_tracked`` counters per task, bounding the
    count error by a few times N / ``max_items_tracked``.
    """
    top = (light_rows.where(F.col("device_id").isNotNull())
           .agg(F.expr(f"approx_top_k(device_id, {int(k)}, {int(max_items_tracked)})").alias("_top")))
    return (top.select(F.explode("_top").alias("_t"))
            .select(F.col("_t.item").alias("device_id"), F.col("_t.count").cast("long").alias("est")))


def payload_size_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: count, p50/p90/p99 and max of payload UTF-8 sizes (distinct records, non-null values)."""
    recs = distinct_records(records.where(F.col("value").isNotNull())
                            .select(*POSITION, utf8_length(F.col("value")).cast("long").alias("size")))
    size = F.col("size")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (recs.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max(size).alias("max"))
            .select("topic", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "max"))
