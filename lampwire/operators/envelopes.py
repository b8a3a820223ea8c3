"""Connect envelopes: ``{"schema": ..., "payload": ...}`` records of the MQTT source connector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampwire.functions import json as jf

ENVELOPE_SCHEMA = (
    "struct<schema:struct<name:string,"
    "fields:array<struct<field:string,type:string,optional:boolean>>>,"
    "payload:struct<source:string,light:string,content:string,battery:string>>")
PAYLOAD_FIELDS = ("source", "light", "content", "battery")
KINDS = jf.marked_struct({"schema": T.StructType(), "payload": jf.marked_struct({n: T.StringType() for n in PAYLOAD_FIELDS})})


def unwrap(rows: DataFrame) -> DataFrame:
    """Typed scan fields and schema details of envelope records; others get 'not_envelope'.

    An envelope is one JSON object whose 'schema' and 'payload' are both
    objects.  A string that holds the text of an object is none.
    """
    value = F.col("value")
    parsed = F.from_json(jf.keep_numbers(value), ENVELOPE_SCHEMA, jf.STRICT)
    kinds = F.from_json(jf.mark_strings(value), KINDS, jf.STRICT)
    ok = (jf.is_json_object(value, allow_duplicate_keys=True)
          & kinds["\x01schema"].isNotNull() & kinds["\x01payload"].isNotNull())
    staged = rows.select("*", parsed.alias("_e"), F.coalesce(ok, F.lit(False)).alias("_ok"), kinds["\x01payload"].alias("_kinds"))
    e = F.col("_e")

    def field(name):
        return jf.as_written(e["payload"][name], F.col("_kinds")[f"\x01{name}"])

    return staged.select(
        "*",
        F.when(F.col("_ok"), e["schema"]["name"]).alias("schema_name"),
        F.when(F.col("_ok"), F.transform(e["schema"]["fields"], lambda f: f["field"])).alias("field_names"),
        F.when(F.col("_ok"), e["schema"]["fields"]).alias("_fields"),
        *[F.when(F.col("_ok"), field(n)).alias(n) for n in ("source", "light", "content")],
        F.when(F.col("_ok"), field("battery").try_cast("int")).alias("battery"),
        F.when(~F.col("_ok"), F.lit("not_envelope")).alias("error")).drop("_e", "_ok", "_kinds")


def schema_signatures(unwrapped: DataFrame) -> DataFrame:
    """Distinct envelope schemas ('field:type:optional' per entry) with count and first/last time."""
    sig = F.transform(F.col("_fields"), lambda f: F.concat_ws(
        ":", f["field"], f["type"], F.when(f["optional"], F.lit("true")).otherwise(F.lit("false"))))
    return (unwrapped.where(F.col("error").isNull())
            .select(sig.alias("signature"), "timestamp")
            .groupBy("signature")
            .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))
