"""Web notifications: the ``body`` of each notification record as the message the page shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampwire.functions import json as jf
from lampwire.operators.records import msg_id, project_once


def notification_messages(records: DataFrame, key: str = "body") -> DataFrame:
    """Body text per record; 'missing_body' without the key, 'not_json' for non-objects.

    A JSON null body is a null message without error; other scalars,
    objects and arrays come back as their JSON text.
    """
    value = F.col("value")
    parsed = F.struct(jf.object_struct(value, [key]).alias("p"), jf.object_has_key(value, key).alias("has"))
    result = jf.bind(parsed, lambda b: F.struct(
        F.when(b["p"].isNotNull() & b["has"], b["p"][key]).alias("message"),
        F.when(b["p"].isNull(), F.lit("not_json")).when(~b["has"], F.lit("missing_body")).alias("error")))
    return project_once(records, "partition", "offset", "timestamp", result.alias("_r"),
                        msg_id().alias("_id"), value.alias("_raw")).select(
        "partition", "offset", "timestamp", "_r.message", "_r.error", "_id", "_raw")


def notification_feed(records: DataFrame, key: str = "body") -> DataFrame:
    return notification_messages(records, key).drop("_id", "_raw")
