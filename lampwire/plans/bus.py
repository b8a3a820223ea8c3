"""Routing, redaction and payload jobs over ``bus_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwire import schemas, sources
from lampwire.functions import json as jf
from lampwire.functions import lenient as lf
from lampwire.operators import records as rec
from lampwire.operators import graph, routing


def routed(spark: SparkSession, folder: str, mode: str = "json") -> DataFrame:
    """Every chain topic's rows for the landed records (the router's output)."""
    return routing.route_records(sources.bus_records(spark, folder), mode=mode)


def light_control(spark: SparkSession, folder: str, mode: str = "json") -> DataFrame:
    """Rows reaching light-control-topic, one per msg_id."""
    return routing.route_to(sources.bus_records(spark, folder), schemas.LIGHT_TOPIC, mode)


def light_commands(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of ``light_control`` without their payloads, for jobs that only count or time them."""
    landed = sources.bus_records(spark, folder).where(F.col("topic").isin(*schemas.CHAIN))
    recs = rec.distinct_records(landed.select(*rec.POSITION, "timestamp", "device_id"))
    return recs.select(rec.msg_id().alias("msg_id"), F.lit(schemas.LIGHT_TOPIC).alias("topic"),
                       F.col("topic").alias("entry_topic"), "partition", "offset", "timestamp", "device_id")


def route_topics(spark: SparkSession, folder: str) -> DataFrame:
    return routed(spark, folder, "json")


def route_topics_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return routed(spark, folder, "lenient")


def route_by_config(spark: SparkSession, folder: str) -> DataFrame:
    """Every record on its own topic and at the end of each path of enabled routes, loops refused."""
    return routing.route_by_paths(sources.bus_records(spark, folder), graph.route_paths(sources.read_table(spark, folder, "topic_routes")))


def distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records with their ``topic:partition:offset`` id and value."""
    recs = rec.distinct_records(sources.bus_records(spark, folder).select(*rec.POSITION, "value"))
    return recs.select(rec.msg_id().alias("msg_id"), "value")


def strip_fields(spark: SparkSession, folder: str, fields=("content",)) -> DataFrame:
    return distinct_messages(spark, folder).select(
        "msg_id", "value", jf.strip_fields_json(F.col("value"), fields).alias("stripped"))


def strip_fields_lenient(spark: SparkSession, folder: str, fields=("content",)) -> DataFrame:
    return distinct_messages(spark, folder).select(
        "msg_id", "value", lf.strip_fields_lenient(F.col("value"), fields).alias("stripped"))


def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_messages(spark, folder).select(
        "msg_id", lf.extract_fields(F.col("value")).alias("fields"))


def render_fields(spark: SparkSession, folder: str) -> DataFrame:
    return extract_fields(spark, folder).select(
        "msg_id", lf.render_fields(F.col("fields")).alias("rendered"))


def parse_payload_maps(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_messages(spark, folder).select(
        "msg_id", jf.json_fields(F.col("value")).alias("fields"))


def redaction_leaks(spark: SparkSession, folder: str, fields=("content",)) -> DataFrame:
    """Saved messages whose router-style redaction differs from strict JSON redaction.

    Compares key sets and shared values of the two results; a null strict
    result differs from any lenient string.
    """
    recs = rec.distinct_records(
        sources.bus_records(spark, folder).where(F.col("topic").isin(*schemas.ARCHIVED_TOPICS))
        .select(*rec.POSITION, "value")).where(F.col("value").isNotNull())
    json_map = jf.drop_keys(jf.json_fields(F.col("value")), list(fields))
    drop = F.array(*[F.lit(k) for k in fields])
    kept = F.filter(lf.lenient_entries(F.col("value")), lambda e: ~F.array_contains(drop, e["key"]))
    both = rec.project_once(recs, rec.msg_id().alias("msg_id"), json_map.alias("_jm"), kept.alias("_le"))
    # set algebra on keys and (key, value) pairs; no lambda looks up another column
    json_entries = F.array_sort(F.map_entries(F.col("_jm")))
    json_keys = F.coalesce(F.map_keys(F.col("_jm")), F.array().cast("array<string>"))
    len_keys = F.transform(F.col("_le"), lambda e: e["key"])
    shared = F.array_intersect(len_keys, json_keys)
    no_entries = F.array().cast("array<struct<key:string,value:string>>")
    same = F.transform(F.array_intersect(F.col("_le"), F.coalesce(json_entries, no_entries)),
                       lambda e: e["key"])
    out = rec.project_once(
        both, "msg_id",
        jf.fields_json(F.col("_jm")).alias("json_value"),
        lf.render_entries(F.col("_le")).alias("lenient_value"),
        F.array_except(len_keys, json_keys).alias("extra_keys"),
        F.array_sort(F.array_except(shared, same)).alias("changed_keys"),
        F.size(F.col("_le")).alias("_n_len"),
        F.coalesce(F.size(F.map_keys(F.col("_jm"))), F.lit(-1)).alias("_n_json"))
    differs = ((F.size("extra_keys") > 0) | (F.size("changed_keys") > 0)
               | (F.col("_n_json") != F.col("_n_len")) | F.col("json_value").isNull())
    return out.where(differs).drop("_n_len", "_n_json")


def dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    return rec.dedupe_records(sources.bus_records(spark, folder))


def expire_records(spark: SparkSession, folder: str, as_of: str = "2024-03-31 00:00:00",
                   hours: int = 168) -> DataFrame:
    return rec.expire_records(sources.bus_records(spark, folder), as_of, hours)


def forward_topic(spark: SparkSession, folder: str, src: str = schemas.SCAN_TOPIC,
                  dst: str = schemas.SOURCE_DB_TOPIC) -> DataFrame:
    return routing.forward(sources.bus_records(spark, folder), src, dst)


def mirror_topics(spark: SparkSession, folder: str, pattern: str = ".*", source_alias: str = "A",
                  target_alias: str = "B") -> DataFrame:
    return routing.mirror_topics(sources.bus_records(spark, folder), pattern, source_alias, target_alias)


def scan_topic(spark: SparkSession, folder: str, topic: str = schemas.LIGHT_TOPIC,
               group: str | None = "mqtt_bridge_group") -> DataFrame:
    """One topic's distinct records as canonical rows, from the earliest record or a group's position.

    With a group, each partition starts at the group's current committed
    offset (latest commit); partitions without a commit start at the earliest
    record.  The per-partition positions are a tiny table, broadcast.
    """
    from lampwire.operators import cursors as cur
    from lampwire.operators.joins import broadcast_if_small
    recs = rec.distinct_records(sources.scan_topic(sources.bus_records(spark, folder), topic))
    if group is not None:
        commits = sources.read_table(spark, folder, "offset_commits").where(
            (F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic)))
        pos = broadcast_if_small(cur.latest_cursors(commits).select(
            F.col("partition").alias("_p"), F.col("committed_offset").alias("_start")))
        recs = (recs.join(pos, recs["partition"] == pos._p, "left")
                .where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))))
    return recs.select(rec.msg_id().alias("msg_id"), "topic", "partition", "offset", "timestamp",
                       "key", "value", "device_id")


def notification_feed(spark: SparkSession, folder: str,
                      topic: str = schemas.NOTIFICATION_TOPIC) -> DataFrame:
    """The web page's notifications: each record's ``body`` as the message shown."""
    from lampwire.operators import notifications
    recs = rec.distinct_records(sources.scan_topic(sources.bus_records(spark, folder), topic))
    return notifications.notification_feed(recs)


def export_lines(spark: SparkSession, folder: str, topic: str = schemas.LINES_TOPIC) -> DataFrame:
    """The lines the file sink writes for a topic: every non-null value, unchanged."""
    recs = rec.distinct_records(sources.scan_topic(sources.bus_records(spark, folder), topic))
    return recs.where(F.col("value").isNotNull()).select("partition", "offset", "value")


def unwrap_envelopes(spark: SparkSession, folder: str,
                     topic: str = schemas.ENVELOPE_TOPIC) -> DataFrame:
    from lampwire.operators import envelopes
    recs = rec.distinct_records(sources.scan_topic(sources.bus_records(spark, folder), topic))
    out = envelopes.unwrap(recs.select(rec.msg_id().alias("msg_id"), "value"))
    return out.select("msg_id", "schema_name", "field_names", "source", "light", "content", "battery", "error")


def envelope_schema_versions(spark: SparkSession, folder: str,
                             topic: str = schemas.ENVELOPE_TOPIC) -> DataFrame:
    from lampwire.operators import envelopes
    recs = rec.distinct_records(sources.scan_topic(sources.bus_records(spark, folder), topic))
    return envelopes.schema_signatures(envelopes.unwrap(recs.select("timestamp", "value")))


def save_topic_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows reaching save-data-db-topic (the archive's input), one per msg_id."""
    return routing.route_to(sources.bus_records(spark, folder), schemas.SAVE_TOPIC)


def archive_saved_messages(spark: SparkSession, folder: str) -> DataFrame:
    from lampwire.operators import archive
    return archive.archive_documents(save_topic_rows(spark, folder))


def archive_shapes(spark: SparkSession, folder: str) -> DataFrame:
    from lampwire.operators import archive
    return archive.archive_shapes(archive_saved_messages(spark, folder))


def fan_out_save_topic(spark: SparkSession, folder: str) -> DataFrame:
    return routing.fan_out(save_topic_rows(spark, folder))


def merge_light_control(spark: SparkSession, folder: str) -> DataFrame:
    from lampwire.operators import producers
    web = producers.web_commands(sources.read_table(spark, folder, "web_requests"))
    return routing.fan_in_light_control(light_control(spark, folder), web)


def map_values(spark: SparkSession, folder: str) -> DataFrame:
    """Digits masked in every distinct record's value (a caller transformation), key kept."""
    from lampwire.operators.transform import map_values as apply_map
    recs = rec.distinct_records(sources.bus_records(spark, folder))
    return apply_map(recs.select(rec.msg_id().alias("msg_id"), "topic", "key", "value"),
                     lambda v: F.regexp_replace(v, r"[0-9]", "#"))
