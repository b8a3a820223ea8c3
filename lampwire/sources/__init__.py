"""Readers for landed bus tables, in batch and as streams.

Tables are Parquet files or folders named ``<table>.parquet`` under a data
folder.  Batch reads let Catalyst prune columns and push filters into the scan;
stream reads use the Parquet file source with an explicit schema, so new files
landing in the folder become new micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwire import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(folder, name))


def bus_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bus_records")


def stream_table(spark: SparkSession, folder: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table.

    ``folder`` may hold the table as a single ``<name>.parquet`` file next to
    other tables (a glob filter picks it) or as a folder of part files that
    grows over time.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_bus_records(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, "bus_records", schemas.BUS_RECORDS, max_files_per_trigger)


def scan_topic(records: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic, matched exactly; the filter reaches the Parquet scan."""
    return records.where(F.col("topic") == F.lit(topic))


def ingest_lines(texts: DataFrame, topic: str = schemas.LINES_TOPIC,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One broker record per text line, as the file source connector emits them.

    A line ends at LF, CR or CRLF; a final terminator does not open another
    line, so empty and null texts give no row while empty lines between
    terminators do.  Runs entirely in the JVM: split, then posexplode.
    """
    body = F.regexp_replace(F.col(text_col), r"(\r\n|\r|\n)\z", "")
    lines = F.when((F.col(text_col).isNull()) | (F.col(text_col) == ""), F.array()) \
             .otherwise(F.split(body, r"\r\n|\r|\n", -1))
    return (texts.select(F.col(id_col).alias(id_col), F.posexplode(lines).alias("pos", "value"))
            .select(id_col, (F.col("pos") + 1).cast("int").alias("line_no"),
                    F.lit(topic).alias("topic"), "value"))


def broker_records(spark: SparkSession, bootstrap_servers: str, topics: str | None = None,
                   pattern: str | None = None, starting_offsets: str = "earliest",
                   **options: str) -> DataFrame:
    """Stream broker records in the bus record layout (needs Spark's Kafka connector on the classpath).

    Keys and values arrive as bytes and are decoded as UTF-8 (invalid bytes
    become U+FFFD); ``device_id`` is null because the broker does not carry it.
    ``startingOffsets`` applies only to a query's first start; after that its
    checkpoint decides where reading resumes.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets))
    if pattern:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", topics)
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        "topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        F.lit(None).cast("string").alias("device_id"))
