"""Operations jobs: offsets, consumer positions, delivery, traffic, audits and route checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwire import schemas, sources
from lampwire.functions.json import is_json_object
from lampwire.operators import approx, bridge, cursors, delivery, graph, monitoring, storage
from lampwire.operators import archive as arch
from lampwire.operators import commands as cmd
from lampwire.operators import notifications
from lampwire.operators import records as rec
from lampwire.plans import bus


def _records(spark, folder):
    return sources.bus_records(spark, folder)


def _commits(spark, folder):
    return sources.read_table(spark, folder, "offset_commits")


def _receipts(spark, folder):
    return sources.read_table(spark, folder, "delivery_receipts")


def topic_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.topic_offsets(_records(spark, folder))


def latest_cursors(spark: SparkSession, folder: str) -> DataFrame:
    return cursors.latest_cursors(_commits(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return cursors.consumer_lag(_records(spark, folder), latest_cursors(spark, folder))


def pending_records(spark: SparkSession, folder: str) -> DataFrame:
    return cursors.pending_records(_records(spark, folder), latest_cursors(spark, folder))


def next_messages(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    return cursors.next_messages(_records(spark, folder), latest_cursors(spark, folder), n)


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_report(bus.light_commands(spark, folder), _receipts(spark, folder))


def lost_commands(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.lost_commands(bus.light_control(spark, folder), _receipts(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.duplicate_deliveries(_receipts(spark, folder))


def delivery_latency_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.latency_by_device(bus.light_commands(spark, folder), _receipts(spark, folder))


def approx_delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.approx_latency(bus.light_commands(spark, folder), _receipts(spark, folder))


def topic_audit(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.topic_audit(_records(spark, folder), sources.read_table(spark, folder, "declared_topics"))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.late_records(_records(spark, folder))


def topic_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.topic_hourly_traffic(_records(spark, folder))


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.partition_skew(_records(spark, folder))


def approx_distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_devices(_records(spark, folder))


def approx_payload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.payload_size_quantiles(_records(spark, folder))


def route_reachability(spark: SparkSession, folder: str, include_disabled: bool = False) -> DataFrame:
    return graph.reachability(sources.read_table(spark, folder, "topic_routes"), include_disabled)


def route_cycles(spark: SparkSession, folder: str, include_disabled: bool = True) -> DataFrame:
    return graph.route_cycles(sources.read_table(spark, folder, "topic_routes"), include_disabled)


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every message a stage could not handle, with the stage, reason and raw input.

    Stages: the bridge (undecodable payloads), the archive (saved values that
    are not objects), the actuators (unparseable commands) and the
    notification reader.  Routing runs once: one projection over the routed
    save-topic and light-topic rows yields both routed stages.
    """
    bridge_part = bridge.bridge_rejects(sources.read_table(spark, folder, "device_messages")).select(
        F.lit("bridge_in").alias("stage"), F.col("landing_id").cast("string").alias("id"),
        F.col("error").alias("reason"), "raw")
    routed = bus.routed(spark, folder).where(F.col("topic").isin(schemas.SAVE_TOPIC, schemas.LIGHT_TOPIC))
    is_save = F.col("topic") == schemas.SAVE_TOPIC
    reason = F.when(is_save, arch.archive_error(F.col("value"))).otherwise(cmd.command_error(F.col("value")))
    staged = rec.project_once(
        routed, F.when(is_save, F.lit("archive")).otherwise(F.lit("actuator")).alias("stage"),
        F.col("msg_id").alias("id"), reason.alias("reason"), F.col("value").alias("raw"))
    routed_part = staged.where(F.col("reason").isNotNull())
    notes = notifications.notification_messages(
        rec.distinct_records(sources.scan_topic(_records(spark, folder), schemas.NOTIFICATION_TOPIC)))
    note_part = notes.where(F.col("error").isNotNull()).select(
        F.lit("notification").alias("stage"), F.col("_id").alias("id"), F.col("error").alias("reason"),
        F.col("_raw").alias("raw"))
    return bridge_part.unionByName(routed_part).unionByName(note_part)


def audit_tap(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and bad messages crossing each boundary of the bus.

    One aggregate over the routed rows, per topic, counts rows, null values
    and non-object values; each chain topic's row is its own stage, and the
    save and light-control rows also give the archive and egress stages.  A
    stage without traffic has a row of zeros.  The
    bridge stage is one aggregate over the device messages.
    """
    routed = bus.routed(spark, folder)
    per_topic = routed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.when(F.col("topic") == schemas.SAVE_TOPIC,
                          ~is_json_object(F.col("value"), allow_duplicate_keys=True))).alias("not_objects"))

    def stage(name, bad):
        return F.struct(F.lit(name).alias("stage"), F.col("messages"), bad.alias("bad"))

    stages = F.array(
        stage(None, F.col("nulls")),
        F.when(F.col("topic") == schemas.SAVE_TOPIC, stage("archive", F.col("not_objects"))),
        F.when(F.col("topic") == schemas.LIGHT_TOPIC, stage("bridge_out", F.col("nulls"))))
    routed_stages = (per_topic.select("topic", F.inline(F.filter(stages, lambda x: x.isNotNull())))
                     .select(F.coalesce(F.col("stage"), F.col("topic")).alias("stage"), "messages", "bad"))
    silent = spark.range(1).select(F.explode(F.array(*map(F.lit, [*schemas.CHAIN, "archive", "bridge_out"]))).alias("stage"),
                                   F.lit(0).cast("long").alias("messages"), F.lit(0).cast("long").alias("bad"))
    routed_stages = routed_stages.unionByName(silent).groupBy("stage").agg(
        F.sum("messages").alias("messages"), F.sum("bad").alias("bad"))
    ingest = bridge.bridge_ingest(sources.read_table(spark, folder, "device_messages"))
    bridge_row = ingest.agg(F.count(F.lit(1)).alias("messages"),
                            F.count_if(F.col("error").isNotNull()).alias("bad")).select(
        F.lit("bridge_in").alias("stage"), "messages", "bad")
    return routed_stages.unionByName(bridge_row)


def topic_retention_audit(spark: SparkSession, folder: str, as_of: str = "2024-03-31 00:00:00") -> DataFrame:
    """Per declared topic: records already past that topic's own retention as of ``as_of``.

    Distinct records are counted per topic in one partial aggregate against
    each topic's cutoff (``as_of`` minus its ``retention_hours``); the
    declared-topic table is configuration-sized and broadcast after a check.
    """
    from lampwire.functions.time import utc_timestamp
    from lampwire.operators.joins import broadcast_if_small
    declared = broadcast_if_small(sources.read_table(spark, folder, "declared_topics").select(
        F.col("topic").alias("_dt"), "retention_hours",
        F.timestamp_add("HOUR", -F.col("retention_hours"), utc_timestamp(as_of)).alias("cutoff")))
    recs = rec.distinct_records(_records(spark, folder).select(*rec.POSITION, "timestamp"))
    joined = declared.join(recs, recs["topic"] == declared["_dt"], "left")
    expired = F.col("timestamp") < F.col("cutoff")
    return (joined.groupBy(F.col("_dt").alias("topic"), "retention_hours", "cutoff")
            .agg(F.count("offset").alias("records"), F.count_if(expired).alias("expired"),
                 F.min(F.when(expired, F.col("timestamp"))).alias("oldest_expired")))


def route_config_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Configured routes that cannot work as provisioned.

    A route is listed when its source topic is undeclared or nothing feeds it,
    or when its destination topic is not declared.  A topic is fed by landed
    records or by an enabled route that writes to it.
    """
    routes = sources.read_table(spark, folder, "topic_routes")
    audit = monitoring.topic_audit(_records(spark, folder), sources.read_table(spark, folder, "declared_topics"))
    status = audit.select(F.col("topic").alias("_t"), F.col("status").alias("_s"), F.col("n").alias("_n"))
    src = status.select(F.col("_t").alias("_st"), F.col("_s").alias("src_status"), F.col("_n").alias("src_records"))
    dst = status.select(F.col("_t").alias("_dt"), F.col("_s").alias("dst_status"), F.col("_n").alias("dst_records"))
    joined = (routes.join(src, routes["src_topic"] == src["_st"], "left")
              .join(dst, routes["dst_topic"] == dst["_dt"], "left"))
    fed = routes.where("enabled").select(F.col("dst_topic").alias("_ft")).distinct().withColumn("_fed", F.lit(True))
    joined = joined.join(fed, joined["src_topic"] == fed["_ft"], "left")
    src_status = F.when((F.col("src_status") == "unused") & F.col("_fed"), F.lit("ok")).otherwise(
        F.coalesce(F.col("src_status"), F.lit("undeclared")))
    dst_status = F.coalesce(F.col("dst_status"), F.lit("undeclared"))
    return (joined.select("route_id", "src_topic", "dst_topic", "enabled", src_status.alias("src_status"),
                          dst_status.alias("dst_status"),
                          F.coalesce(F.col("src_records"), F.lit(0)).alias("src_records"))
            .where((F.col("src_status") != "ok") | (F.col("dst_status") == "undeclared")))


def audit_records(spark: SparkSession, folder: str) -> DataFrame:
    """The audit table behind ``audit_tap``: one row per message and boundary it crosses.

    One pass over the routed rows: each row is its topic's stage, and
    save-topic and light-control rows also stand for the archive and egress
    stages.  The bridge stage comes from the device messages.
    """
    routed = bus.routed(spark, folder)
    save = F.col("topic") == schemas.SAVE_TOPIC
    light = F.col("topic") == schemas.LIGHT_TOPIC
    null_value = F.col("value").isNull()

    def row(stage, bad):
        return F.struct(stage.alias("stage"), F.col("msg_id").alias("id"), bad.alias("bad"))

    stages = F.array(
        row(F.col("topic"), null_value),
        F.when(save, row(F.lit("archive"), ~is_json_object(F.col("value"), allow_duplicate_keys=True))),
        F.when(light, row(F.lit("bridge_out"), null_value)))
    routed_rows = routed.select(F.inline(F.filter(stages, lambda x: x.isNotNull())))
    ingest = bridge.bridge_ingest(sources.read_table(spark, folder, "device_messages"))
    bridge_rows = ingest.select(F.lit("bridge_in").alias("stage"), F.col("landing_id").cast("string").alias("id"),
                                F.col("error").isNotNull().alias("bad"))
    return routed_rows.unionByName(bridge_rows)


def device_receipt_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, light commands sent after its last logged receipt: devices that went quiet.

    A device that never logged a receipt counts all its commands.  The last
    receipt per device is one row per device and is broadcast after a size
    check, so the commands are not shuffled by device for the join (above the
    limit, adaptive execution splits a hot device's partition); the result is
    one partial aggregate per device.
    """
    from lampwire.operators.joins import broadcast_if_small
    sent = bus.light_commands(spark, folder).where(F.col("device_id").isNotNull())
    last = (_receipts(spark, folder).where(F.col("device_id").isNotNull())
            .groupBy(F.col("device_id").alias("_d")).agg(F.max("received_at").alias("last_receipt_at")))
    joined = sent.join(broadcast_if_small(last), sent["device_id"] == F.col("_d"), "left")
    after = F.col("last_receipt_at").isNull() | (F.col("timestamp") > F.col("last_receipt_at"))
    return (joined.where(after)
            .groupBy("device_id", "last_receipt_at")
            .agg(F.count(F.lit(1)).alias("unacknowledged"), F.min("timestamp").alias("first_sent_at"),
                 F.max("timestamp").alias("last_sent_at")))


def consumer_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    return cursors.lag_history(_records(spark, folder), _commits(spark, folder))


def topic_storage_daily(spark: SparkSession, folder: str) -> DataFrame:
    return storage.storage_daily(storage.stored_sizes(_records(spark, folder)), sources.read_table(spark, folder, "declared_topics"))


def receipt_latency_trend(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.latency_trend(bus.light_commands(spark, folder), _receipts(spark, folder))


def refused_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Enabled routes that carry nothing because they lie on a loop."""
    return (graph.usable_routes(sources.read_table(spark, folder, "topic_routes")).where("refused")
            .select("route_id", "src_topic", "dst_topic"))
