"""What the actuators do: parse commands, decide torch actions, track device state.

Message order is (timestamp, offset, msg_id) ascending -- never arrival
order -- so late records take their place by their own timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampwire import schemas
from lampwire.functions import json as jf
from lampwire.functions.time import MICROS_PER_DAY, micros, utc_micros
from lampwire.operators.records import project_once
from lampwire.operators.sequence import materialized, running_scan

MESSAGE_ORDER = ["timestamp", "offset", "msg_id"]
KNOWN_ACTIONS = ("on", "off", "blink")


def dispatch_action(light: Column) -> Column:
    """Exact match of the light literal: on, off, blink; anything else (null included) is 'none'.

    A map lookup reads ``light`` once, however expensive the expression is.
    """
    actions = F.create_map(*[F.lit(x) for pair in schemas.ACTIONS.items() for x in pair])
    return F.coalesce(F.try_element_at(actions, light), F.lit("none"))


def actuator_actions(light_rows: DataFrame, source_key: str = "source",
                     light_key: str = "light", keep_value: bool = False) -> DataFrame:
    """Parse each command reaching the devices and decide its torch action.

    A command is one JSON object with non-null values under the exact keys
    ``source_key`` and ``light_key``; otherwise the row is kept with ``error``
    'not_json' or 'missing_field' and null source, light and action.
    ``keep_value`` also carries the raw value (for reject tables).
    """
    extra = ["value"] if keep_value else []
    parsed = light_rows.select("msg_id", "device_id", "timestamp", "offset", *extra,
                               jf.object_struct(F.col("value"), [source_key, light_key]).alias("_f"))
    src = F.col("_f")[source_key]
    light = F.col("_f")[light_key]
    error = (F.when(F.col("_f").isNull(), F.lit("not_json"))
              .when(src.isNull() | light.isNull(), F.lit("missing_field")))
    staged = parsed.select("msg_id", "device_id", "timestamp", "offset", *extra,
                           src.alias("_src"), light.alias("_light"), error.alias("error"))
    ok = F.col("error").isNull()
    return project_once(staged,
        "msg_id", "device_id", "timestamp", "offset",
        F.when(ok, F.col("_src")).alias("source"),
        F.when(ok, F.col("_light")).alias("light"),
        F.when(ok, dispatch_action(F.col("_light"))).alias("action"),
        "error", *extra)


def command_error(value: Column, source_key: str = "source", light_key: str = "light") -> Column:
    """Why a command payload cannot act on a device: 'not_json', 'missing_field' or null."""
    return jf.bind(jf.object_struct(value, [source_key, light_key]), lambda f: (
        F.when(f.isNull(), F.lit("not_json"))
         .when(f[source_key].isNull() | f[light_key].isNull(), F.lit("missing_field"))))


def delivered(actions: DataFrame) -> DataFrame:
    """Commands the device acted on: parsed without error and addressed to a device."""
    return actions.where(F.col("error").isNull() & F.col("device_id").isNotNull())


def device_state(actions: DataFrame) -> DataFrame:
    """Each device's display and torch after all delivered commands.

    One hash aggregate with partial (map-side) aggregation: ``max_by`` on the
    message order picks the last command, and on a key that is null for
    unknown commands picks the last command that moved the torch.  A hot
    device is reduced in every map task before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in MESSAGE_ORDER])
    known = F.col("action").isin(*KNOWN_ACTIONS)
    return (delivered(actions).groupBy("device_id").agg(
                F.max_by(F.struct("source", "light"), order).alias("_last"),
                F.max_by(F.col("action"), F.when(known, order)).alias("_torch"),
                F.count(F.lit(1)).alias("commands"))
            .select("device_id", F.col("_last.source").alias("source"),
                    F.col("_last.light").alias("light"),
                    F.coalesce(F.col("_torch") == F.lit("on"), F.lit(False)).alias("torch_on"),
                    "commands"))


def torch_repair(actions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each device's torch as commanded and as it is, and the light command that corrects it.

    The intended state follows the last command in message order, the actual one the
    last command received, where a repeated receipt acts again.  Receipts are first
    reduced to the latest of each message, so that the join meets one row on either side.
    """
    sent = delivered(actions).where(F.col("action").isin(*KNOWN_ACTIONS))
    latest = receipts.groupBy("msg_id").agg(F.max(F.struct("received_at", "receipt_id")).alias("_got"))
    lit = F.struct("msg_id", (F.col("action") == "on").alias("on"))
    last = sent.join(latest, "msg_id", "left").groupBy("device_id").agg(
        F.max_by(lit, F.struct(*MESSAGE_ORDER)).alias("_intended"), F.max_by(lit, F.col("_got")).alias("_actual"))
    intended, actual = F.col("_intended.on"), F.coalesce("_actual.on", F.lit(False))
    return last.select("device_id", intended.alias("intended_on"), F.col("_intended.msg_id").alias("intended_msg_id"),
                       actual.alias("actual_on"), F.col("_actual.msg_id").alias("actual_msg_id"),
                       F.when(intended & ~actual, F.lit(schemas.LIGHT_ON)).when(~intended & actual, F.lit(schemas.LIGHT_OFF)).alias("light"))


def torch_schedule(actions: DataFrame) -> DataFrame:
    """Timed torch switches: one for on/off, six alternating 500 ms steps for a blink."""
    blink = F.array(*[F.lit(i % 2 == 0) for i in range(schemas.BLINK_STEPS)])
    steps = (F.when(F.col("action") == "on", F.array(F.lit(True)))
              .when(F.col("action") == "off", F.array(F.lit(False)))
              .when(F.col("action") == "blink", blink)
              .otherwise(F.array().cast("array<boolean>")))
    return (actions.where(F.col("error").isNull())
            .select("msg_id", "device_id", "timestamp", F.posexplode(steps).alias("step", "torch_on"))
            .select("msg_id", F.col("step").cast("int").alias("step"), "device_id", "timestamp",
                    "torch_on", (F.col("step") * F.lit(schemas.BLINK_STEP_MS)).cast("long").alias("offset_ms")))


def torch_state_timeline(actions: DataFrame) -> DataFrame:
    """Display and torch state after every delivered command, numbered per device.

    Uses the skew-safe ``running_scan``: the last torch-moving action at or
    before each message decides the torch.
    """
    rows = delivered(actions).select(
        "device_id", "msg_id", "timestamp", "offset", "light", "action",
        F.when(F.col("action").isin(*KNOWN_ACTIONS), F.col("action")).alias("_known"))
    scanned = running_scan(rows, ["device_id"], MESSAGE_ORDER,
                           last_before={"_prev_known": "_known"}, seq_col="seq")
    state = F.coalesce(F.col("_known"), F.col("_prev_known"))
    return scanned.select("device_id", "seq", "msg_id", "timestamp", "light", "action",
                          F.coalesce(state == F.lit("on"), F.lit(False)).alias("torch_on"))


def torch_on_time(actions: DataFrame, end: dt.datetime | str = "2024-04-01 00:00:00") -> DataFrame:
    """Milliseconds of lit torch per device and UTC day.

    Only torch-moving messages (on, off, blink) matter.  An 'on' lights the
    torch until the device's next such message; a 'blink' gives three 500 ms
    spells at +0, +1000 and +2000 ms, each cut where the next such message
    begins.  The skew-safe ``running_scan`` hands every move its predecessor,
    which closes the predecessor's spells; each device's last move (a partial
    aggregate) runs until ``end``, a last blink to
    its own end.  Spells are cut at UTC midnights and summed.
    """
    end_us = utc_micros(end)
    moves = materialized(delivered(actions).where(F.col("action").isin(*KNOWN_ACTIONS))
                         .select("device_id", "msg_id", "timestamp", "offset", "action",
                                 micros("timestamp").alias("_t")))
    paired = running_scan(moves, ["device_id"], MESSAGE_ORDER,
                          last_before={"_prev_t": "_t", "_prev_action": "action"}, materialize=False)
    closed = (paired.where(F.col("_prev_t").isNotNull())
              .select("device_id", F.col("_prev_t").alias("start"),
                      F.col("_prev_action").alias("action"), F.col("_t").alias("stop")))
    order = F.struct(*[F.col(c) for c in MESSAGE_ORDER])
    open_ended = (moves.groupBy("device_id")
                  .agg(F.max_by(F.struct("_t", "action"), order).alias("_last"))
                  .select("device_id", F.col("_last._t").alias("start"),
                          F.col("_last.action").alias("action"),
                          F.when(F.col("_last.action") == "blink", F.lit(2**62)).otherwise(F.lit(end_us)).alias("stop")))
    spans = closed.unionByName(open_ended)

    def spell(a, b):
        return F.struct(a.alias("s"), b.alias("e"))

    on_spell = F.array(spell(F.col("start"), F.col("stop")))
    blink_spells = F.array(*[
        spell(F.col("start") + F.lit(k * 2 * schemas.BLINK_STEP_MS * 1000),
              F.least(F.col("start") + F.lit((k * 2 + 1) * schemas.BLINK_STEP_MS * 1000), F.col("stop")))
        for k in range(schemas.BLINK_STEPS // 2)])
    spells = F.when(F.col("action") == "on", on_spell).when(F.col("action") == "blink", blink_spells)
    lit_spells = (spans.where(F.col("action").isin("on", "blink"))
                  .select("device_id", F.explode(spells).alias("sp"))
                  .where(F.col("sp.e") > F.col("sp.s")))
    day0 = F.floor(F.col("sp.s") / F.lit(MICROS_PER_DAY))
    day1 = F.floor((F.col("sp.e") - 1) / F.lit(MICROS_PER_DAY))
    per_day = (lit_spells.select("device_id", "sp", F.explode(F.sequence(day0, day1)).alias("_d"))
               .select("device_id", "_d",
                       (F.least(F.col("sp.e"), (F.col("_d") + 1) * MICROS_PER_DAY)
                        - F.greatest(F.col("sp.s"), F.col("_d") * MICROS_PER_DAY)).alias("_us")))
    return (per_day.groupBy("device_id", "_d").agg(F.sum("_us").alias("_us"))
            .where(F.col("_us") > 0)
            .select("device_id", F.date_from_unix_date(F.col("_d").cast("int")).alias("day"),
                    F.floor(F.col("_us") / 1000).cast("long").alias("on_ms")))
