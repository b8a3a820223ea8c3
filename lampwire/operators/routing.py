"""The topic router: hops, the four-hop chain, fan-in, fan-out and mirroring.

The original router copied every message through four broker hops, writing
each one back to the broker.  Here the whole chain is one projection: each
distinct record is expanded (``inline`` of a slice of a five-element array)
into the rows it produces on its entry topic and every later chain topic.
The redaction of hop three is computed once per record, so the chain costs a
single scan plus the deduplication shuffle, with no exchange per hop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampwire import schemas
from lampwire.functions import json as jf
from lampwire.functions import lenient as lf
from lampwire.operators.records import distinct_records, msg_id

MESSAGE_COLUMNS = list(schemas.MESSAGE_COLUMNS)


def strip_value(value, mode: str = "json", fields=("content",)):
    """Redaction of one payload column: ``json`` (strict, the default) or ``lenient`` (router text)."""
    if mode == "json":
        return jf.strip_fields_json(value, fields)
    if mode == "lenient":
        return lf.strip_fields_lenient(value, fields)
    raise ValueError(f"unknown strip mode {mode!r}")


def value_after_strip(mode: str = "json", fields=("content",), chain=schemas.CHAIN,
                      strip_index: int = schemas.STRIP_HOP_INDEX) -> Column:
    """A message's value on the topics behind the strip hop; messages that enter there keep theirs."""
    early = F.col("topic").isin(list(chain[:strip_index]))
    return F.when(early, strip_value(F.col("value"), mode, fields)).otherwise(F.col("value"))


def route_records(records: DataFrame, mode: str = "json", fields=("content",),
                  chain=schemas.CHAIN, strip_index: int = schemas.STRIP_HOP_INDEX,
                  dedupe: bool = True, keep_entry_value: bool = False) -> DataFrame:
    """Expand broker records into their rows on every chain topic.

    A record on a chain topic (exact match) yields one row for its own topic
    and one per later topic.  Topics before ``chain[strip_index]`` carry the
    entry value; later ones carry the redacted value when the record entered
    before the strip hop, else the entry value unchanged.  Records on other
    topics yield nothing.  ``msg_id`` and the entry metadata survive every hop.
    ``keep_entry_value`` adds the entry record's value as ``entry_value``.
    """
    chain = list(chain)
    rows = records.where(F.col("topic").isin(chain))
    if dedupe:
        rows = distinct_records(rows)
    entry_pos = F.array_position(F.array(*[F.lit(t) for t in chain]), F.col("topic")).cast("int")
    staged = rows.select(
        msg_id().alias("msg_id"), F.col("topic").alias("entry_topic"), "partition", "offset",
        "timestamp", "key", "device_id", "value", entry_pos.alias("entry_pos"),
        F.when(entry_pos <= strip_index, strip_value(F.col("value"), mode, fields))
         .otherwise(F.col("value")).alias("late_value"))
    hops = F.array(*[
        F.struct(F.lit(t).alias("topic"),
                 F.col("value" if i < strip_index else "late_value").alias("hop_value"))
        for i, t in enumerate(chain)])
    extra = ["value"] if keep_entry_value else []
    expanded = staged.select(
        "msg_id", "entry_topic", "partition", "offset", "timestamp", "key", "device_id", *extra,
        F.inline(F.slice(hops, F.col("entry_pos"), F.lit(len(chain) + 1) - F.col("entry_pos"))))
    tail = [F.col("value").alias("entry_value")] if keep_entry_value else []
    return expanded.select("msg_id", "topic", "entry_topic", "partition", "offset", "timestamp",
                           "key", "device_id", F.col("hop_value").alias("value"), *tail)


def route_to(records: DataFrame, topic: str, mode: str = "json", fields=("content",),
             chain=schemas.CHAIN, strip_index: int = schemas.STRIP_HOP_INDEX,
             dedupe: bool = True) -> DataFrame:
    """The router's rows on one chain topic, without expanding the other hops.

    Equal to ``topic_rows(route_records(...), topic)``: every record entering
    at or before ``topic`` gives exactly one row there, so this is a filter
    and a projection -- the redaction runs only where ``topic`` needs it.
    """
    chain = list(chain)
    idx = chain.index(topic)
    rows = records.where(F.col("topic").isin(chain[: idx + 1]))
    if dedupe:
        rows = distinct_records(rows)
    value = F.col("value") if idx < strip_index else value_after_strip(mode, fields, chain, strip_index)
    return rows.select(msg_id().alias("msg_id"), F.lit(topic).alias("topic"),
                       F.col("topic").alias("entry_topic"), "partition", "offset", "timestamp", "key",
                       "device_id", value.alias("value"))


def route_by_paths(records: DataFrame, paths: list[dict], dedupe: bool = True) -> DataFrame:
    """Send every record down all ``paths`` from its topic in one pass (see ``graph.route_paths``).

    The plan is one scan and one projection whatever the routes are: each entry
    topic has its list of ``(topic, path, version)``, and a record's value is
    stripped once for each distinct series of removals on its paths.  Only
    removing landed copies shuffles.  Works on batches and streams.
    """
    if not paths:
        paths = [{"entry_topic": None, "topic": None, "path": [], "strips": []}]
    series = sorted({repr(p["strips"]): p["strips"] for p in paths if p["strips"]}.values(), key=repr)
    by_entry: dict[str, list[dict]] = {}
    for path in paths:
        by_entry.setdefault(path["entry_topic"], []).append(path)

    def stops(entry: list[dict]) -> Column:
        return F.array(*[F.struct(F.lit(p["topic"]).cast("string").alias("topic"), F.array(*map(F.lit, p["path"])).cast("array<int>").alias("path"),
                                  F.lit(series.index(p["strips"]) + 1 if p["strips"] else 0).alias("version")) for p in entry])

    def stripped(strips: list[list[str]]) -> Column:
        value = F.col("value")
        for fields in strips:
            value = strip_value(value, "json", fields)
        entries = [t for t, own in by_entry.items() if any(p["strips"] == strips for p in own)]
        return F.when(F.col("topic").isin(entries), value)

    rows = records.where(F.col("topic").isin(list(by_entry)))
    if dedupe:
        rows = distinct_records(rows)
    stop_lists = F.coalesce(*[F.when(F.col("topic").eqNullSafe(F.lit(t)), stops(own)) for t, own in by_entry.items()])
    staged = rows.select(msg_id().alias("msg_id"), F.col("topic").alias("entry_topic"), "partition", "offset", "timestamp", "key", "device_id",
                         F.array(F.col("value"), *map(stripped, series)).alias("_versions"), stop_lists.alias("_stops"))
    return (staged.select("*", F.inline("_stops"))
            .select("msg_id", "path", "topic", "entry_topic", "partition", "offset", "timestamp", "key", "device_id",
                    F.get("_versions", F.col("version")).alias("value")))


def topic_rows(routed: DataFrame, topic: str) -> DataFrame:
    """The routed rows on one topic (one per msg_id)."""
    return routed.where(F.col("topic") == F.lit(topic))


def forward(records: DataFrame, src: str = schemas.SCAN_TOPIC,
            dst: str = schemas.SOURCE_DB_TOPIC, dedupe: bool = True) -> DataFrame:
    """One router hop: copy ``src``'s distinct records unchanged to ``dst``."""
    rows = records.where(F.col("topic") == F.lit(src))
    if dedupe:
        rows = distinct_records(rows)
    return rows.select(msg_id().alias("msg_id"), F.lit(dst).alias("topic"), "partition", "offset",
                       "timestamp", "key", "value", "device_id")


def mirror_topics(records: DataFrame, pattern: str = ".*", source_alias: str = "A",
                  target_alias: str = "B") -> DataFrame:
    """Copy topics fully matching ``pattern`` under ``<source_alias>.<topic>``.

    Topics that came from the target cluster (prefixed ``<target_alias>.``)
    are skipped, so two clusters mirroring each other do not loop.
    """
    anchored = f"^(?:{pattern})\\z"
    rows = distinct_records(records.where(
        F.col("topic").rlike(anchored) & ~F.col("topic").startswith(f"{target_alias}.")))
    return rows.select(F.concat(F.lit(f"{source_alias}."), F.col("topic")).alias("topic"),
                       F.col("topic").alias("source_topic"), "partition", "offset", "timestamp",
                       "key", "value", "device_id")


def fan_in_light_control(light_rows: DataFrame, web_commands: DataFrame) -> DataFrame:
    """UNION ALL of routed commands and direct web button writes to light-control-topic.

    Routed rows that entered on light-control-topic itself are the direct
    writes' broker copies, so only rows routed in from earlier topics count as
    'routed'.  Direct writes skip the redaction hop.  Nothing is deduplicated.
    """
    routed_part = (light_rows.where(F.col("entry_topic") != F.lit(schemas.LIGHT_TOPIC))
                   .select(F.lit("routed").alias("origin"), F.col("msg_id").alias("source_id"),
                           "device_id", F.col("timestamp").alias("time"), "value"))
    direct = (web_commands.where(F.col("topic") == F.lit(schemas.LIGHT_TOPIC))
              .select(F.lit("web_request").alias("origin"),
                      F.col("request_id").cast("string").alias("source_id"),
                      "device_id", F.col("received_at").alias("time"), "value"))
    return routed_part.unionByName(direct)


def fan_out(topic_df: DataFrame, subscribers=("archive", "strip_hop")) -> DataFrame:
    """Every subscriber gets the whole topic: one row per subscriber and message."""
    subs = F.array(*[F.lit(s) for s in subscribers])
    return topic_df.select(F.explode(subs).alias("subscriber"), "msg_id", "value")
