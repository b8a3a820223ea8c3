"""Batch writers for the bus's outputs: topics, the archive, rejects, text lines, outboxes.

Every writer takes the output folder as an argument and writes Parquet (or
text for line exports) with Spark's file committer, one file set per task.
``mode`` is Spark's save mode; the streaming jobs in ``lampwire.streaming``
give exactly-once appends across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_topics(routed: DataFrame, path: str, mode: str = "append", writer: str | None = None) -> None:
    """Each row under ``path`` in the topic that it names, unchecked.

    Several jobs may write one topic: each ``writer`` has files of its own, and
    ``mode="overwrite"`` replaces only the writer's rows on the topics present in ``routed``.  So
    rerunning a job adds nothing and leaves other jobs and topics alone.  ``read_topics`` gives all rows back.
    """
    # Folder names cannot tell a null name from an empty one, so they get a prefix and the name stays a column too.
    folder = F.when(F.col("topic").isNull(), F.lit("none")).otherwise(F.concat(F.lit("topic "), "topic"))
    out = (routed.withColumns({"written_by": F.lit(writer or "any"), "on_topic": folder}).write.mode(mode)
           .partitionBy("written_by", "on_topic"))
    if mode == "overwrite":
        out = out.option("partitionOverwriteMode", "dynamic")
    out.parquet(path)


def read_topics(spark: SparkSession, path: str, *topics: str | None) -> DataFrame:
    """All writers' rows on ``topics``, or on every topic; only the files of these topics are read."""
    rows = spark.read.option("mergeSchema", "true").parquet(path)
    if topics:
        rows = rows.where(F.col("on_topic").isin(["none" if t is None else f"topic {t}" for t in topics]))
    return rows.drop("written_by", "on_topic")


def _stored(spark, path: str) -> DataFrame | None:
    """The table at ``path``, or None when the folder is missing or empty; any other fault is raised."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append only rows whose ``key`` is not stored at ``path`` yet.

    Rerunning an append-only job (archive documents, bridged records) after a
    failure or over overlapping input then neither loses nor repeats rows:
    stored keys are removed with an anti join before the append.
    """
    existing = _stored(rows.sparkSession, path)
    if existing is not None:
        stored = existing.select(F.col(key).alias("_stored")).distinct()
        rows = rows.join(stored, rows[key] == stored["_stored"], "left_anti")
    rows.write.mode("append").parquet(path)


def write_split(rows: DataFrame, good_path: str, rejects_path: str, mode: str = "append",
                key: str | None = None) -> None:
    """Rows without ``error`` to ``good_path``, the others to ``rejects_path``.

    With ``key`` and ``mode="append"`` both sides use ``append_new``, so a
    rerun adds no duplicates.  The input is persisted for the two writes.
    """
    rows = rows.persist()
    try:
        good, bad = rows.where(F.col("error").isNull()), rows.where(F.col("error").isNotNull())
        if key and mode == "append":
            append_new(good, good_path, key)
            append_new(bad, rejects_path, key)
        else:
            good.write.mode(mode).parquet(good_path)
            bad.write.mode(mode).parquet(rejects_path)
    finally:
        rows.unpersist()


def write_lines(values: DataFrame, path: str, column: str = "value", mode: str = "append") -> None:
    """Each non-null value as one line of text files (order across files is free)."""
    values.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_table(rows: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = rows.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def to_broker(rows: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str | None = None):
    """Stream rows to the broker: key and value as UTF-8, to ``topic`` or each row's ``topic``.

    Needs Spark's Kafka connector on the classpath.  Delivery is at least
    once, as with any broker sink; consumers key on ``msg_id``-style ids.
    """
    out = rows.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                      *([] if topic else [F.col("topic")]))
    writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", checkpoint))
    if topic:
        writer = writer.option("topic", topic)
    return writer.start()
