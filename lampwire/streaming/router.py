"""Continuous topic routing, archiving, notification serving and device state."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwire import schemas
from lampwire.operators import archive, commands, notifications, routing
from lampwire.operators.records import distinct_records
from lampwire.streaming import run_to_end, start


def routed_stream(records: DataFrame, mode: str = "json", spread_copies: bool = False) -> DataFrame:
    """Chain rows of a record stream; landed copies are dropped by position state.

    ``spread_copies`` first removes copies per input partition (see
    ``distinct_records``), for sources that land the same record in bulk.
    """
    chain = records.where(F.col("topic").isin(*schemas.CHAIN))
    return routing.route_records(distinct_records(chain, spread_copies), mode=mode, dedupe=False)


def route_to_topics(records: DataFrame, out_dir: str, checkpoint: str, mode: str = "json",
                    available_now: bool = True,
                    interval: str | None = None, spread_copies: bool = False):
    """Write every chain topic's rows to ``out_dir/topic=<name>`` with the file sink."""
    q = (start(routed_stream(records, mode, spread_copies), checkpoint, available_now, interval)
         .format("parquet").partitionBy("topic").start(out_dir))
    return run_to_end(q) if available_now else q


def route_by_batch(records: DataFrame, out_dir: str, checkpoint: str, tag: dict | None = None,
                   mode: str = "json", available_now: bool = True,
                   interval: str | None = None):
    """Route with ``foreachBatch``: batch ``b`` lands in ``out_dir/batch=b/topic=...``.

    ``tag`` adds literal columns (for example the run number).  A retried
    batch overwrites its own folder, so output stays exactly-once.
    """
    tag = dict(tag or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("*", *[F.lit(v).alias(k) for k, v in tag.items()])
        out.write.mode("overwrite").partitionBy("topic").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    q = start(routed_stream(records, mode), checkpoint, available_now, interval).foreachBatch(write).start()
    return run_to_end(q) if available_now else q


def archive_to_collection(records: DataFrame, archive_dir: str, rejects_dir: str, checkpoint: str,
                          available_now: bool = True,
                          interval: str | None = None):
    """Append save-topic documents to the archive and error rows to the rejects table."""
    saved = routing.route_to(records, schemas.SAVE_TOPIC)
    docs = archive.archive_documents(saved)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            name = f"batch={batch_id}"
            batch.where(F.col("error").isNull()).write.mode("overwrite").parquet(os.path.join(archive_dir, name))
            batch.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(os.path.join(rejects_dir, name))
        finally:
            batch.unpersist()

    q = start(docs, checkpoint, available_now, interval).foreachBatch(write).start()
    return run_to_end(q) if available_now else q


def fan_out_subscribers(records: DataFrame, out_dirs: dict[str, str], checkpoints: dict[str, str],
                        available_now: bool = True, interval: str | None = None) -> dict:
    """Give every subscriber of the save topic its own stream: one query, sink and checkpoint each.

    Subscribers progress independently; each receives every save-topic
    message (value unchanged, nulls included) exactly once.
    """
    saved = routing.route_to(records, schemas.SAVE_TOPIC).select("msg_id", "value")
    queries = {}
    for name, out in out_dirs.items():
        q = start(saved, checkpoints[name], available_now, interval).format("parquet").start(out)
        queries[name] = run_to_end(q) if available_now else q
    return queries


def serve_notifications(records: DataFrame, out_dir: str, checkpoint: str,
                        topic: str = schemas.NOTIFICATION_TOPIC, available_now: bool = True,
                        interval: str | None = None):
    """Notification messages of each new record, written once with the file sink."""
    recs = distinct_records(records.where(F.col("topic") == F.lit(topic)))
    q = (start(notifications.notification_feed(recs), checkpoint, available_now, interval)
         .format("parquet").start(out_dir))
    return run_to_end(q) if available_now else q


def device_state_updates(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                         interval: str | None = None):
    """Maintain per-device display and torch state as commands stream in.

    The state is a streaming aggregate keyed by device: ``max_by`` on the
    message order (so late records take their place by timestamp) plus a
    count, kept in the state store across batches and restarts.  In update
    mode each batch emits only the devices it changed, written to
    ``out_dir/batch=<id>``; ``current_device_state`` reads the latest row of
    every device.
    """
    light = routing.route_to(records, schemas.LIGHT_TOPIC)
    state = commands.device_state(commands.actuator_actions(light))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    q = (start(state, checkpoint, available_now, interval).outputMode("update")
         .foreachBatch(write).start())
    return run_to_end(q) if available_now else q


def current_device_state(spark, out_dir: str) -> DataFrame:
    """Each device's row from the newest batch that changed it (a partial aggregate)."""
    updates = spark.read.parquet(out_dir)
    latest = F.max_by(F.struct("source", "light", "torch_on", "commands"), F.col("batch"))
    return (updates.groupBy("device_id").agg(latest.alias("_s"))
            .select("device_id", "_s.source", "_s.light", "_s.torch_on", "_s.commands"))
