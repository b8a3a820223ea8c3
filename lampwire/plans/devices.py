"""Device-side jobs: torch actions, state, schedules and the full scan-to-torch trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwire import schemas, sources
from lampwire.functions import json as jf
from lampwire.operators import commands as cmd
from lampwire.operators import archive, producers, routing
from lampwire.plans import bus


def actuator_actions(spark: SparkSession, folder: str) -> DataFrame:
    return cmd.actuator_actions(bus.light_control(spark, folder))


def commands_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Commands reaching the actuators, counted by source, light and action (nulls form a group)."""
    return (actuator_actions(spark, folder)
            .groupBy("source", "light", "action")
            .agg(F.count(F.lit(1)).alias("n")))


def device_state(spark: SparkSession, folder: str) -> DataFrame:
    return cmd.device_state(actuator_actions(spark, folder))


def torch_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return cmd.torch_schedule(actuator_actions(spark, folder))


def torch_state_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return cmd.torch_state_timeline(actuator_actions(spark, folder))


def torch_on_time(spark: SparkSession, folder: str, end: str = "2024-04-01 00:00:00") -> DataFrame:
    return cmd.torch_on_time(actuator_actions(spark, folder), end)


def unknown_light_values(spark: SparkSession, folder: str) -> DataFrame:
    """Light texts that reached devices but name no command, with message and device counts."""
    return (actuator_actions(spark, folder)
            .where(F.col("error").isNull() & (F.col("action") == "none"))
            .groupBy("light")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("device_id").alias("devices")))


def actuator_egress(spark: SparkSession, folder: str) -> DataFrame:
    """light-control messages as device outbox rows on the action topic; the key is dropped."""
    return producers.egress_device(bus.light_control(spark, folder))


def heavy_devices_topk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` devices receiving the most light commands (ties by device id).

    Counting is a partial aggregate; the top-k is a ``TakeOrderedAndProject``
    that keeps ``k`` rows per task, never a global sort.
    """
    counts = (bus.light_commands(spark, folder).where(F.col("device_id").isNotNull())
              .groupBy("device_id").agg(F.count(F.lit(1)).alias("commands")))
    top = counts.orderBy(F.col("commands").desc(), F.col("device_id").asc()).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("commands").desc(), F.col("device_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "device_id", "commands")


def scan_to_torch(spark: SparkSession, folder: str) -> DataFrame:
    """Each QR scan's archived content and the command the actuators receive for it.

    Scans become their published events, enter the scan topic as keyless
    records and go through the router; the archive sees the save-topic value
    and the actuators the light-control value.
    """
    scans = sources.read_table(spark, folder, "qr_scans")
    events = producers.scan_events(scans)
    entered = events.select(
        F.lit(schemas.SCAN_TOPIC).alias("topic"), F.lit(0).alias("partition"),
        F.col("scan_id").alias("offset"), F.col("scanned_at").alias("timestamp"),
        F.lit(None).cast("string").alias("key"), "value", "device_id")
    # one light-control row per scan: no shuffle, the router's own hop logic
    control_rows = routing.topic_rows(
        routing.route_records(entered, dedupe=False, keep_entry_value=True), schemas.LIGHT_TOPIC)
    control = jf.json_fields(F.col("value"))
    return control_rows.select(
        F.col("offset").alias("scan_id"), "device_id",
        archive.to_document(F.col("entry_value"))["content"].alias("archived_content"),
        F.col("value").alias("control_value"),
        cmd.dispatch_action(jf.object_field(control, "light")).alias("action"))


def web_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """For each web post: is it archived, with what content, and which light command results.

    Requests become their published records and go through the router
    (without deduplication: each request is its own record).  Chain requests
    yield exactly one light-control row each; other topics -- misspelled
    ones included -- are stored but not routed.  A union, never a join.
    """
    requests = sources.read_table(spark, folder, "web_requests")
    published = producers.web_commands(requests)
    entered = published.select(
        "topic", F.lit(0).alias("partition"), F.col("request_id").alias("offset"),
        F.col("received_at").alias("timestamp"), "key", "value", "device_id")
    control_rows = routing.topic_rows(
        routing.route_records(entered, dedupe=False, keep_entry_value=True), schemas.LIGHT_TOPIC)
    light = jf.object_struct(F.col("value"), ["light"])["light"]
    archived = F.col("entry_topic").isin(*schemas.ARCHIVED_TOPICS)
    routed_part = control_rows.select(
        F.col("offset").alias("request_id"), F.col("entry_topic").alias("topic"),
        archived.alias("archived"),
        F.when(archived, archive.to_document(F.col("entry_value"))["content"]).alias("archived_content"),
        light.alias("control_light"))
    unrouted = (published.where(F.col("topic").isNull() | ~F.col("topic").isin(*schemas.CHAIN))
                .select("request_id", "topic", F.lit(False).alias("archived"),
                        F.lit(None).cast("string").alias("archived_content"),
                        F.lit(None).cast("string").alias("control_light")))
    both = routed_part.unionByName(unrouted)
    return both.select("request_id", "topic", "archived", "archived_content", "control_light",
                       F.when(F.col("control_light").isNotNull(),
                              cmd.dispatch_action(F.col("control_light"))).alias("action"))


def device_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Scans, web requests, delivered commands and receipts per device and UTC day.

    The four inputs are projected to (device, day, one-hot counts) and
    unioned, then summed in one partial aggregate -- one shuffle instead of a
    chain of outer joins.
    """
    from lampwire.functions.time import utc_day

    def part(df, ts, kind):
        kinds = ("scans", "requests", "commands", "receipts")
        return df.where(F.col("device_id").isNotNull()).select(
            "device_id", utc_day(ts).alias("day"),
            *[F.lit(1 if k == kind else 0).cast("long").alias(k) for k in kinds])

    union = (part(sources.read_table(spark, folder, "qr_scans"), "scanned_at", "scans")
             .unionByName(part(sources.read_table(spark, folder, "web_requests"), "received_at", "requests"))
             .unionByName(part(bus.light_commands(spark, folder), "timestamp", "commands"))
             .unionByName(part(sources.read_table(spark, folder, "delivery_receipts"), "received_at", "receipts")))
    return (union.groupBy("device_id", "day")
            .agg(*[F.sum(k).alias(k) for k in ("scans", "requests", "commands", "receipts")]))


def approx_heavy_devices(spark: SparkSession, folder: str) -> DataFrame:
    from lampwire.operators import approx
    return approx.heavy_devices(bus.light_commands(spark, folder))


def torch_repair(spark: SparkSession, folder: str) -> DataFrame:
    return cmd.torch_repair(actuator_actions(spark, folder), sources.read_table(spark, folder, "delivery_receipts"))


def torch_repair_commands(spark: SparkSession, folder: str) -> DataFrame:
    """The corrections of ``torch_repair`` as messages for the light-control topic."""
    wrong = torch_repair(spark, folder).where("light is not null")
    return wrong.select("device_id", F.lit(schemas.LIGHT_TOPIC).alias("topic"), F.lit(None).cast("string").alias("key"),
                        producers.web_command_value(F.col("light"), F.lit(None).cast("string")).alias("value"))
