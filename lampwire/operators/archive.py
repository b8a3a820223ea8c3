"""The document archive: saved messages as documents of their top-level fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampwire.functions import json as jf
from lampwire.operators.records import project_once

DOCUMENT_FIELDS = ("source", "light", "content")


def to_document(value: Column) -> Column:
    """A struct(source, light, content, fields, error) for one saved payload.

    The payload must be one JSON object (repeated keys allowed; the last value
    counts, the key is listed once at its first place).  Anything else gives
    error 'not_an_object' and null fields.
    """
    parsed = jf.object_struct(value, DOCUMENT_FIELDS)
    return jf.bind(parsed, lambda p: F.struct(
        *[p[n].alias(n) for n in DOCUMENT_FIELDS],
        F.when(p.isNotNull(), jf.object_keys(value)).alias("fields"),
        F.when(p.isNull(), F.lit("not_an_object")).alias("error")))


def archive_error(value: Column) -> Column:
    """Why a saved payload cannot be archived: 'not_an_object', or null."""
    return F.when(~jf.is_json_object(value, allow_duplicate_keys=True), F.lit("not_an_object"))


def archive_documents(save_rows: DataFrame) -> DataFrame:
    """One document row per message reaching the save topic -- append-only, no dedup by payload."""
    docs = project_once(save_rows, "msg_id", "device_id", "timestamp", to_document(F.col("value")).alias("d"))
    return (docs.select("msg_id", "device_id", "timestamp",
                    *[F.col(f"d.{n}").alias(n) for n in DOCUMENT_FIELDS],
                    F.col("d.fields").alias("fields"), F.col("d.error").alias("error")))


def archive_shapes(documents: DataFrame) -> DataFrame:
    """Distinct document field sets (sorted keys) with document and with-content counts."""
    return (documents.where(F.col("error").isNull())
            .select(F.array_sort(F.array_distinct("fields")).alias("keys"), "content")
            .groupBy("keys")
            .agg(F.count(F.lit(1)).alias("n"), F.count("content").alias("with_content")))
