"""Producers at the edges of the bus: scanner events, web commands, device egress, envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwire import schemas
from lampwire.functions.text import has_content


def scan_event_value(content):
    """The JSON a scanner phone publishes: source 'mobile', light 'pisca', then the content."""
    return F.to_json(F.struct(F.lit(schemas.SOURCE_MOBILE).alias("source"),
                              F.lit(schemas.LIGHT_BLINK).alias("light"),
                              content.alias("content")))


def scan_events(scans: DataFrame, device_topic: str = schemas.DEVICE_SCAN_TOPIC) -> DataFrame:
    """Scanner reads as published events; cancelled scans (null content) are dropped.

    Empty and blank content is kept untrimmed; double reads stay separate rows.
    """
    return (scans.where(F.col("content").isNotNull())
            .select("scan_id", "device_id", "scanned_at", F.lit(device_topic).alias("topic"),
                    scan_event_value(F.col("content")).alias("value")))


def nonblank_scans(scans: DataFrame) -> DataFrame:
    """Scans whose text has a non-white-space character; accepted text stays untrimmed."""
    return scans.where(has_content(F.col("content"))).select("scan_id", "content")


def web_command_value(light, content):
    """The web app's message: source 'Web', light (default 'pisca'), content only when non-empty.

    ``to_json`` leaves out null struct fields, so an absent content is not written.
    """
    return F.to_json(F.struct(
        F.lit(schemas.SOURCE_WEB).alias("source"),
        F.coalesce(light, F.lit(schemas.LIGHT_BLINK)).alias("light"),
        F.nullif(content, F.lit("")).alias("content")))


def web_commands(requests: DataFrame) -> DataFrame:
    """Web form posts as keyless broker records for the topic each one names (unchecked)."""
    return requests.select(
        "request_id", "device_id", "received_at", "topic",
        F.lit(None).cast("string").alias("key"),
        web_command_value(F.col("light"), F.col("content")).alias("value"))


def egress_device(light_rows: DataFrame, device_topic: str = schemas.DEVICE_ACTION_TOPIC) -> DataFrame:
    """Device outbox rows: the value as UTF-8 bytes, unchanged; the key is not carried.

    A null value cannot be published and is flagged 'null_value'.
    """
    return light_rows.select(
        "msg_id", "device_id", "timestamp", F.lit(device_topic).alias("device_topic"),
        F.encode(F.col("value"), "UTF-8").alias("payload"),
        F.when(F.col("value").isNull(), F.lit("null_value")).alias("error"))


SCAN_FIELDS = ("source", "light", "content")


def envelope_value(source, light, content):
    """Wrap a scan event in the connect worker's schema-and-payload envelope."""
    schema = F.struct(
        F.lit("struct").alias("type"), F.lit(False).alias("optional"),
        F.array(*[F.struct(F.lit(n).alias("field"), F.lit("string").alias("type"),
                           F.lit(False).alias("optional")) for n in SCAN_FIELDS]).alias("fields"))
    payload = F.struct(source.alias("source"), light.alias("light"), content.alias("content"))
    return F.to_json(F.struct(schema.alias("schema"), payload.alias("payload")))


def wrap_scan_envelopes(scans: DataFrame) -> DataFrame:
    return (scans.where(F.col("content").isNotNull())
            .select("scan_id", envelope_value(F.lit(schemas.SOURCE_MOBILE), F.lit(schemas.LIGHT_BLINK),
                                              F.col("content")).alias("value")))
