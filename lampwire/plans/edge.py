"""Jobs at the edges of the bus: phones, the web app and the MQTT bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwire import schemas, sources
from lampwire.functions.text import has_content
from lampwire.operators import bridge, producers, repeats
from lampwire.operators.joins import broadcast_if_small


def publish_scan_events(spark: SparkSession, folder: str) -> DataFrame:
    return producers.scan_events(sources.read_table(spark, folder, "qr_scans"))


def filter_nonblank_scans(spark: SparkSession, folder: str) -> DataFrame:
    return producers.nonblank_scans(sources.read_table(spark, folder, "qr_scans"))


def wrap_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return producers.wrap_scan_envelopes(sources.read_table(spark, folder, "qr_scans"))


def publish_web_commands(spark: SparkSession, folder: str) -> DataFrame:
    return producers.web_commands(sources.read_table(spark, folder, "web_requests"))


def web_request_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem found in each web request (a report; requests are not changed).

    The declared-topic check is a left join against the provisioned topics,
    a configuration-sized table that is broadcast after a size check.
    """
    requests = sources.read_table(spark, folder, "web_requests")
    declared = broadcast_if_small(
        sources.read_table(spark, folder, "declared_topics").select(F.col("topic").alias("_dt")).distinct())
    joined = requests.join(declared, requests.topic == declared._dt, "left")
    topic, light, content = F.col("topic"), F.col("light"), F.col("content")
    empty_topic = topic.isNull() | (topic == "")
    problems = F.array(
        F.when(empty_topic, F.lit("no_topic")),
        F.when(~empty_topic & F.col("_dt").isNull(), F.lit("undeclared_topic")),
        F.when(light.isNotNull() & ~light.isin(schemas.LIGHT_ON, schemas.LIGHT_OFF, schemas.LIGHT_BLINK),
               F.lit("unknown_light")),
        F.when(topic.isin(schemas.SAVE_TOPIC, schemas.MISSPELLED_SAVE_TOPIC) & ~has_content(content),
               F.lit("empty_save")))
    return (joined.select("request_id", "topic", "light", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull())
            .select("request_id", "problem", "topic", "light"))


def bridge_ingest_scans(spark: SparkSession, folder: str) -> DataFrame:
    return bridge.bridge_ingest(sources.read_table(spark, folder, "device_messages"))


def payload_utf8_check(spark: SparkSession, folder: str) -> DataFrame:
    return bridge.payload_utf8_check(sources.read_table(spark, folder, "device_messages"))


def ingest_device_json(spark: SparkSession, folder: str) -> DataFrame:
    return bridge.ingest_device_json(sources.read_table(spark, folder, "device_messages"))


def mqtt_redelivery_dedupe(spark: SparkSession, folder: str, window_s: int = 60) -> DataFrame:
    return bridge.drop_redeliveries(sources.read_table(spark, folder, "device_messages"), window_s)


def bridge_ingest_once(spark: SparkSession, folder: str, window_s: int = 60) -> DataFrame:
    """Scans forwarded to the broker without MQTT redeliveries."""
    return bridge.forward_once(sources.read_table(spark, folder, "device_messages"), window_s)


def ingest_lines(spark: SparkSession, folder: str, topic: str = schemas.LINES_TOPIC) -> DataFrame:
    """Each document text as a file: one broker record per line."""
    return sources.ingest_lines(sources.read_table(spark, folder, "documents").select("doc_id", "text"), topic)


def merge_double_inputs(spark: SparkSession, folder: str, window_ms: int = 3000) -> DataFrame:
    """One row per code read or form post, with the quick repeats of it counted in ``times``."""
    scans = repeats.merge_scans(sources.read_table(spark, folder, "qr_scans"), window_ms)
    posts = repeats.merge_requests(sources.read_table(spark, folder, "web_requests"), window_ms)
    return (scans.select(F.lit("scan").alias("kind"), F.col("scan_id").alias("id"), "device_id", "content",
                         F.col("scanned_at").alias("first_at"), "last_at", "times")
            .unionByName(posts.select(F.lit("web").alias("kind"), F.col("request_id").alias("id"), "device_id", "content",
                                      F.col("received_at").alias("first_at"), "last_at", "times")))


def publish_merged_inputs(spark: SparkSession, folder: str, window_ms: int = 3000) -> DataFrame:
    """The messages of ``merge_double_inputs``: each read or post is published once, however often it was repeated."""
    scans = producers.scan_events(repeats.merge_scans(sources.read_table(spark, folder, "qr_scans"), window_ms))
    posts = producers.web_commands(repeats.merge_requests(sources.read_table(spark, folder, "web_requests"), window_ms))
    return (scans.select(F.lit("scan").alias("kind"), F.col("scan_id").alias("id"), "device_id", F.col("scanned_at").alias("timestamp"), "topic", "value")
            .unionByName(posts.select(F.lit("web").alias("kind"), F.col("request_id").alias("id"), "device_id",
                                      F.col("received_at").alias("timestamp"), "topic", "value")))


def code_usage(spark: SparkSession, folder: str) -> DataFrame:
    scans = sources.read_table(spark, folder, "qr_scans").where(has_content(F.col("content")))
    return repeats.code_usage(repeats.merge_scans(scans))
