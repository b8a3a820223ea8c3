"""Inputs made twice by a slip of the hand, merged into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwire.functions.time import micros
from lampwire.operators.sequence import running_scan


def merge_repeats(inputs: DataFrame, alike: list[str], time: str, key: str, window_ms: int = 3000) -> DataFrame:
    """The first input of every run of quick repeats, with the run's ``last_at`` and ``times``.

    Inputs equal in the columns ``alike`` (null equals null) belong together
    while each comes at most ``window_ms`` after the one before.  A first scan marks
    where runs start; a second one, over the starts alone, reads off each start's successor
    where the run ends.  Both split a hot key, and runs may cross the pieces.
    """
    placed = running_scan(inputs, alike, [time, key], max_before={"_before": time}, seq_col="_place")
    starts = placed.where(F.col("_before").isNull() | (micros(time) - micros("_before") > window_ms * 1000))
    ends = inputs.groupBy(*alike).agg((F.count(F.lit(1)) + 1).alias("_place"), F.max(time).alias("_before"))
    marks = starts.unionByName(ends, allowMissingColumns=True).withColumn("_back", -F.col("_place"))
    closed = running_scan(marks, alike, ["_back"], last_before={"_next": "_place", "last_at": "_before"})
    return closed.where(F.col(key).isNotNull()).select(*inputs.columns, "last_at", (F.col("_next") - F.col("_place")).alias("times"))


def merge_scans(scans: DataFrame, window_ms: int = 3000) -> DataFrame:
    """Code reads with content, double reads merged."""
    read = scans.where(F.col("content").isNotNull()).select("scan_id", "device_id", "scanned_at", "content")
    return merge_repeats(read, ["device_id", "content"], "scanned_at", "scan_id", window_ms)


def merge_requests(requests: DataFrame, window_ms: int = 3000) -> DataFrame:
    """Web form posts, double submits merged."""
    posts = requests.select("request_id", "session_id", "device_id", "received_at", "topic", "light", "content")
    return merge_repeats(posts, ["session_id", "device_id", "topic", "light", "content"], "received_at", "request_id", window_ms)


def code_usage(reads: DataFrame) -> DataFrame:
    """Per code: merged reads, devices, and devices that came back on another day.

    Reads are summed up per code and device first, so a very common code is spread over its devices.
    """
    first, last = F.min("scanned_at").alias("first_read_at"), F.max("scanned_at").alias("last_read_at")
    by_device = reads.groupBy("content", "device_id").agg(F.count(F.lit(1)).alias("reads"), first, last)
    back = F.to_date("first_read_at") != F.to_date("last_read_at")
    return by_device.groupBy("content").agg(F.sum("reads").alias("reads"), F.count("device_id").alias("devices"),
                                            F.count_if(back).alias("returning_devices"),
                                            F.min("first_read_at").alias("first_read_at"), F.max("last_read_at").alias("last_read_at"))
