"""Streaming jobs run to completion over a data folder, returning what they wrote.

Each call takes a fresh work folder under the session's checkpoint folder
(``spark.checkpoint.dir``), streams ``bus_records`` with ``availableNow``,
and reads the sink back as a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwire import schemas, sources
from lampwire.operators.routing import MESSAGE_COLUMNS
from lampwire.plans import bus
from lampwire.session import work_dir
from lampwire.streaming import devices, router
from lampwire.functions.time import utc_timestamp

DOCUMENT_COLUMNS = ["msg_id", "device_id", "timestamp", "source", "light", "content", "fields", "error"]


def _routed(spark: SparkSession, folder: str, out: str, *tags: str) -> DataFrame:
    """Routed messages as stored; the schema is given, since a stream without messages to route stores no file."""
    schema = bus.route_topics(spark, folder).select(*MESSAGE_COLUMNS).schema
    for tag in tags:
        schema = schema.add(tag, "integer")
    return spark.read.schema(schema).parquet(out).select(*tags, *MESSAGE_COLUMNS)


def route_topics_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "route-stream")
    out = os.path.join(base, "topics")
    router.route_to_topics(sources.stream_bus_records(spark, folder), out, os.path.join(base, "checkpoint"))
    return _routed(spark, folder, out)


def archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The archive plus the rejects as written by the streaming archiver (rejects carry an error)."""
    base = work_dir(spark, "archive-stream")
    docs, rejects = os.path.join(base, "archive"), os.path.join(base, "rejects")
    router.archive_to_collection(sources.stream_bus_records(spark, folder), docs, rejects,
                                 os.path.join(base, "checkpoint"))
    return (spark.read.parquet(docs).select(*DOCUMENT_COLUMNS)
            .unionByName(spark.read.parquet(rejects).select(*DOCUMENT_COLUMNS)))


def notification_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "notification-stream")
    out = os.path.join(base, "feed")
    router.serve_notifications(sources.stream_bus_records(spark, folder), out, os.path.join(base, "checkpoint"))
    return spark.read.parquet(out).select("partition", "offset", "timestamp", "message", "error")


def device_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "device-state-stream")
    out = os.path.join(base, "state")
    router.device_state_updates(sources.stream_bus_records(spark, folder), out, os.path.join(base, "checkpoint"))
    return router.current_device_state(spark, out)


def resume_routing(spark: SparkSession, folder: str, cut: str = "2024-03-16 00:00:00") -> DataFrame:
    """Route records before ``cut``, stop, then restart on the same checkpoint over everything.

    The landed table is split by Spark into two drops of files in a staging
    folder: the records before ``cut`` land first and run one routes them;
    the rest land next and run two, restarted from run one's checkpoint,
    routes only what is new -- copies of already-routed records included.
    """
    base = work_dir(spark, "resume-routing")
    landing = os.path.join(base, "landing")
    out = os.path.join(base, "routed")
    checkpoint = os.path.join(base, "checkpoint")
    records = sources.bus_records(spark, folder)
    cut_ts = utc_timestamp(cut)
    records.where(F.col("timestamp") < cut_ts).write.parquet(os.path.join(landing, "drop=1"))

    def stream():
        return (spark.readStream.schema(schemas.BUS_RECORDS)
                .option("recursiveFileLookup", "true").parquet(landing))

    router.route_by_batch(stream(), out, checkpoint, tag={"run": 1})
    records.where(F.col("timestamp") >= cut_ts).write.parquet(os.path.join(landing, "drop=2"))
    router.route_by_batch(stream(), out, checkpoint, tag={"run": 2})
    return _routed(spark, folder, out, "run")


def _device_messages(spark: SparkSession, folder: str) -> DataFrame:
    return sources.stream_table(spark, folder, "device_messages", schemas.DEVICE_MESSAGES)


def bridge_stream(spark: SparkSession, folder: str) -> DataFrame:
    """All rows that the running bridge forwarded or rejected, in both directions."""
    base = work_dir(spark, "bridge-stream")
    devices.run_bridge(_device_messages(spark, folder), sources.stream_bus_records(spark, folder), base, os.path.join(base, "checkpoint"))
    schema = devices.bridge_in(sources.read_table(spark, folder, "device_messages")).schema
    rows = [spark.read.schema(schema).parquet(os.path.join(base, name)) for name in ("in", "out")]
    return rows[0].unionByName(rows[1]).select(schema.names)


def run_bus(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of phones and web forms with what it did in the archive and on the device."""
    base = work_dir(spark, "run-bus")
    out = os.path.join(base, "endpoints")
    requests = sources.stream_table(spark, folder, "web_requests", schemas.WEB_REQUESTS)
    devices.run_bus(_device_messages(spark, folder), requests, out, os.path.join(base, "checkpoint"))
    entered = devices.bus_messages(*(sources.read_table(spark, folder, t) for t in ("device_messages", "web_requests")))
    schema = devices.bus_endpoints(entered).schema
    return spark.read.schema(schema).parquet(out).where("endpoint != 'none'").select([c for c in schema.names if c != "value"])
