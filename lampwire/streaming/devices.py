"""The device side of the bus as streams: the bridge in both directions, and the whole bus in one run.

Every query has one file sink, so a batch reaches all its outputs or none of
them, and a restart on the same checkpoint neither loses nor repeats rows.
Outputs that belong together are partitions of that sink's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lampwire import schemas
from lampwire.functions.text import utf8_lossy
from lampwire.operators import archive, bridge, commands, producers, routing
from lampwire.streaming import run_to_end, start


def bridge_in(messages: DataFrame) -> DataFrame:
    """Scans from phones as rows for the scan topic; undecodable ones carry an error."""
    rows = bridge.bridge_ingest(messages)
    return rows.select(F.lit("in").alias("direction"), F.col("landing_id").cast("string").alias("id"),
                       "device_id", "topic", "timestamp", "value", "error")


def bridge_out(records: DataFrame) -> DataFrame:
    """Light commands from the broker as rows for the phones' action topic."""
    rows = producers.egress_device(routing.route_to(records, schemas.LIGHT_TOPIC))
    return rows.select(F.lit("out").alias("direction"), F.col("msg_id").alias("id"), "device_id", F.col("device_topic").alias("topic"),
                       "timestamp", F.col("payload").cast("string").alias("value"), "error")


def run_bridge(messages: DataFrame, records: DataFrame, out: str, checkpoint: str, available_now: bool = True,
               interval: str | None = None) -> dict[str, StreamingQuery]:
    """Run both directions, each with its own read position under ``checkpoint``.

    Rows land in ``out/in`` and ``out/out``, rejects in the partition ``rejected=true`` of each.  A
    direction that fails does not stop the other; its failure is raised when both have ended.
    """
    queries = {name: start(rows.withColumn("rejected", F.col("error").isNotNull()), f"{checkpoint}/{name}", available_now, interval)
               .format("parquet").partitionBy("rejected").start(f"{out}/{name}")
               for name, rows in (("in", bridge_in(messages)), ("out", bridge_out(records)))}
    if available_now:
        failures = []
        for name, query in queries.items():
            try:
                run_to_end(query)
            except Exception as error:
                failures.append(f"{name}: {error}")
        if failures:
            raise RuntimeError("; ".join(failures))
    return queries


def bus_messages(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Phone messages and web posts as they enter the bus; what cannot be decoded has an error and its lossy text."""
    phones = bridge.bridge_ingest(messages, keep_payload=True).select(
        F.concat(F.lit("mqtt:"), "landing_id").alias("msg_id"), "device_id", "timestamp", "topic",
        F.coalesce("value", utf8_lossy(F.col("payload"))).alias("value"), "error")
    web = producers.web_commands(requests).select(
        F.concat(F.lit("web:"), "request_id").alias("msg_id"), "device_id", F.col("received_at").alias("timestamp"), "topic", "value",
        F.lit(None).cast("string").alias("error"))
    return phones.unionByName(web)


def bus_endpoints(entered: DataFrame) -> DataFrame:
    """What each message does at the end of its way: a document in the archive, an action on a device, or a reject."""
    good = F.col("error").isNull()
    documents = archive.archive_documents(entered.where(good & F.col("topic").isin(*schemas.ARCHIVED_TOPICS)))
    light = entered.where(good & F.col("topic").isin(*schemas.CHAIN)).withColumn("value", routing.value_after_strip())
    actions = commands.actuator_actions(light.withColumn("offset", F.lit(0)), keep_value=True)
    undecodable = entered.where(~good)
    columns = ["msg_id", "endpoint", "device_id", "timestamp", "source", "light", "content", "action", "error", "value"]
    empty = {c: F.lit(None).cast("string") for c in columns}
    return (documents.withColumns({"endpoint": F.lit("archive"), "action": empty["action"], "value": empty["value"]}).select(columns)
            .unionByName(actions.withColumns({"endpoint": F.lit("device"), "content": empty["content"]}).select(columns))
            .unionByName(undecodable.withColumns({"endpoint": F.lit("none"), **{c: empty[c] for c in ("source", "light", "content", "action")}})
                         .select(columns)))


def run_bus(messages: DataFrame, requests: DataFrame, out: str, checkpoint: str, available_now: bool = True,
            interval: str | None = None) -> StreamingQuery:
    """Run the whole bus on raw inputs as one query.

    ``out`` has the partitions ``endpoint=archive`` (documents), ``endpoint=device`` (the outbox, with the command's text in
    ``value``) and ``endpoint=none`` (undecodable payloads), each with ``rejected`` false or true.
    """
    rows = bus_endpoints(bus_messages(messages, requests)).withColumn("rejected", F.col("error").isNotNull())
    query = start(rows, checkpoint, available_now, interval).format("parquet").partitionBy("endpoint", "rejected").start(out)
    return run_to_end(query) if available_now else query
