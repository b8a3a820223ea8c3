"""The MQTT bridge: device payloads into broker records, UTF-8 checks, redelivery removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwire import schemas
from lampwire.functions import json as jf
from lampwire.functions.text import utf8_lossy, utf8_text, utf8_valid
from lampwire.functions.time import micros
from lampwire.operators.sequence import running_scan


def payload_utf8_check(messages: DataFrame) -> DataFrame:
    """Payload length, UTF-8 validity and decoded text per device message (never fails)."""
    return messages.select(
        "landing_id", F.octet_length("payload").cast("int").alias("n_bytes"),
        utf8_valid(F.col("payload")).alias("valid"),
        utf8_text(F.col("payload")).alias("text"))


def bridge_ingest(messages: DataFrame, device_topic: str = schemas.DEVICE_SCAN_TOPIC,
                  topic: str = schemas.SCAN_TOPIC, keep_payload: bool = False) -> DataFrame:
    """Forward one MQTT topic's payloads as keyless broker records, decoded byte for byte.

    Undecodable payloads are kept with error 'null_payload' or 'invalid_utf8'
    and a null value instead of stopping the bridge; redeliveries pass through.
    ``keep_payload`` also carries the bytes (for reject tables).
    """
    text = utf8_text(F.col("payload"))
    return (messages.where(F.col("device_topic") == F.lit(device_topic))
            .select("landing_id", "device_id", F.lit(topic).alias("topic"),
                    F.col("received_at").alias("timestamp"), F.lit(None).cast("string").alias("key"),
                    text.alias("value"),
                    F.when(F.col("payload").isNull(), F.lit("null_payload"))
                     .when(text.isNull(), F.lit("invalid_utf8")).alias("error"), *(["payload"] if keep_payload else [])))


def bridge_rejects(messages: DataFrame, device_topic: str = schemas.DEVICE_SCAN_TOPIC) -> DataFrame:
    """The bridge's error rows with the payload as lossy text (invalid bytes become U+FFFD)."""
    text = utf8_text(F.col("payload"))
    error = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(text.isNull(), F.lit("invalid_utf8")))
    return (messages.where(F.col("device_topic") == F.lit(device_topic))
            .select("landing_id", error.alias("error"), utf8_lossy(F.col("payload")).alias("raw"))
            .where(F.col("error").isNotNull()))


def ingest_device_json(messages: DataFrame, device_topic: str = schemas.DEVICE_SCAN_TOPIC) -> DataFrame:
    """Typed scan records from a device topic's JSON payloads, as the MQTT source connector selects them."""
    text = utf8_text(F.col("payload"))
    rec = jf.object_struct(text, ("source", "light", "content"))
    error = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(text.isNull(), F.lit("invalid_utf8"))
              .when(rec.isNull(), F.lit("not_json")))
    staged = (messages.where(F.col("device_topic") == F.lit(device_topic))
              .select("landing_id", "device_id", "received_at", rec.alias("_r"), error.alias("error")))
    return staged.select("landing_id", "device_id", "received_at",
                         *[F.when(F.col("error").isNull(), F.col(f"_r.{n}")).alias(n)
                           for n in ("source", "light", "content")], "error")


def drop_redeliveries(messages: DataFrame, window_s: int = 60) -> DataFrame:
    """Drop MQTT redeliveries (dup true) of a message already received within ``window_s`` seconds.

    A redelivery repeats the device, topic and payload, so rows are compared
    within the key (device_id, device_topic, SHA-256 of the payload), nulls equal to nulls.
    The latest earlier receipt of the key, in (received_at, landing_id)
    order, comes from the skew-safe ``running_scan`` -- one device may send
    the same payload very many times -- and a dup row is dropped when that
    receipt lies within the window.  No pairs of rows are ever formed.
    """
    rows = messages.select("landing_id", "device_id", "device_topic", "received_at", "dup", F.sha2("payload", 256).alias("_payload"))
    scanned = running_scan(rows, ["device_id", "device_topic", "_payload"], ["received_at", "landing_id"],
                           max_before={"_prev": "received_at"})
    within = (micros("received_at") - micros("_prev")) <= F.lit(window_s * 1_000_000)
    return (scanned.where(~(F.col("dup") & F.coalesce(within, F.lit(False))))
            .select("landing_id", "device_id", "device_topic", "received_at", "dup"))


def forward_once(messages: DataFrame, window_s: int = 60) -> DataFrame:
    """``bridge_ingest`` of the messages that ``drop_redeliveries`` keeps."""
    return bridge_ingest(messages.join(drop_redeliveries(messages, window_s).select("landing_id"), "landing_id", "left_semi"))
