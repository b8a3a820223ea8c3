"""Values of JSON payloads come back as they were written."""

import json

import pytest
from pyspark.sql import functions as F

from lampwire.functions import json as jf
from lampwire.operators import archive, bridge, commands, envelopes, notifications

NUMBERS = ["1.50", "1e5", "-0", "12345678901234567890123.10", "7", "-3", "1E+2"]


def _fields(spark, value):
    return spark.createDataFrame([(value,)], "value string").select(jf.json_fields(F.col("value")).alias("f")).first().f


@pytest.mark.parametrize("number", NUMBERS)
def test_numbers(spark, number):
    found = _fields(spark, '{"a": %s, "b": {"c": [%s, "1.50"]}, "d": "x 1.50", "e": true}' % (number, number))
    assert found == {"a": number, "b": '{"c":[%s,"1.50"]}' % number, "d": "x 1.50", "e": "true"}


def test_marks_in_real_text(spark):
    value = json.dumps({"a": "\x01n5", "b": ["\x01n5", 0.5], "c": "\\u0001 1.0", "\x01k": 2.50})
    assert _fields(spark, value) == {"a": "\x01n5", "b": '["\\u0001n5",0.5]', "c": "\\u0001 1.0", "\x01k": "2.5"}


def test_emoji_after_many_backslashes(spark):
    text = "\\" * 40 + "😀"
    assert _fields(spark, json.dumps({"a": [text]}, ensure_ascii=False))["a"] == json.dumps([text], ensure_ascii=False)


def test_struct_fields_and_strict_redaction(spark):
    df = spark.createDataFrame([('{"light": 1.50, "source": {"x": 2.0}, "content": "secret"}',)], "value string")
    row = df.select(jf.object_struct(F.col("value"), ["light", "source"]).alias("s"),
                    jf.strip_fields_json(F.col("value")).alias("r")).first()
    assert tuple(row.s) == ("1.50", '{"x":2.0}')
    assert row.r == '{"light":"1.50","source":"{\\"x\\":2.0}"}'


REPEATED = '{"x":1.50,"x":"\U0001f600 2.0","y":[{"z":-0,"z":"\\\\"}]}'


def test_nested_objects_with_repeated_keys(spark):
    """Every job that returns payload values gives nested objects back as they stand, repeated keys included."""
    value = '{"source": "Web", "light": "pisca", "content": %s, "body": %s}' % (REPEATED, REPEATED)
    df = spark.createDataFrame([("m", value, value.encode(), "d", "qr-code-read-topic", None)],
                               "msg_id string, value string, payload binary, device_id string, device_topic string, timestamp timestamp_ntz")
    assert _fields(spark, value)["content"] == REPEATED
    assert json.loads(df.select(jf.strip_fields_json(F.col("value"), ("body",)).alias("v")).first().v)["content"] == REPEATED
    assert archive.archive_documents(df).first().content == REPEATED
    assert bridge.ingest_device_json(df.withColumn("landing_id", F.lit(1)).withColumn("received_at", F.col("timestamp"))).first().content == REPEATED
    records = df.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)).withColumn("topic", F.lit("web-notification-topic"))
    assert notifications.notification_feed(records).first().message == REPEATED
    odd = value.replace('"pisca"', REPEATED)
    assert commands.actuator_actions(records.withColumn("value", F.lit(odd))).first().light == REPEATED
    envelope = '{"schema": {"name": "scan", "fields": []}, "payload": %s}' % value
    row = envelopes.unwrap(spark.createDataFrame([(envelope,)], "value string")).first()
    assert (row.error, row.content, row.light) == (None, REPEATED, "pisca")


def test_envelopes_need_real_objects(spark):
    payload, schema = {"source": "mobile", "light": "pisca", "content": {"t": "😀", "n": 1}, "battery": 80}, {"name": "scan", "fields": []}
    values = [json.dumps({"schema": s, "payload": p}) for s, p in
              [(schema, payload), (schema, json.dumps(payload)), (json.dumps(schema), payload), (schema, [1])]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    rows = {r.i: r for r in envelopes.unwrap(df).collect()}
    assert [rows[i].error for i in range(4)] == [None, "not_envelope", "not_envelope", "not_envelope"]
    assert (rows[0].content, rows[0].battery) == ('{"t":"😀","n":1}', 80)


def test_one_parse_checks_a_payload_and_gives_its_fields(spark):
    # made-up payloads, some of them deliberately broken
    found = {'{"a":"x]","b":null}': {"a": "x]", "b": None}, ' {"a":{"b":[1]}} ': {"a": '{"b":[1]}'}, "{}": {}, '{"a":"12:30 -0"}': {"a": "12:30 -0"},
             '{"a":1}]': None, '{"a":1},0]': None, '{"a":1},': None, '{"a":1} {}': None, '[{"a":1}]': None, '{"a":1,"a":2}': None, "": None, None: None}
    df = spark.createDataFrame([(v,) for v in found], "value string")
    fields = df.select("value", jf.json_fields(F.col("value")).alias("f"), jf.is_json_object(F.col("value"), True).alias("one"))
    assert {r.value: r.f for r in fields.collect()} == found
    assert {r.value for r in fields.collect() if r.one} == {v for v, f in found.items() if f is not None} | {'{"a":1,"a":2}'}
    assert "jsonObjectKeys" not in fields._jdf.queryExecution().optimizedPlan().toString()


def test_struct_fields_come_from_the_parse_that_checks_the_payload(spark):
    # made-up payloads, some of them deliberately broken
    found = {'{"light":"on","source":"Web","light":"off"}': ("off", "Web"), '{"light":"on","light":null}': (None, None), '{"Light":"on"}': (None, None), "{}": (None, None),
             '{"light":"\\u0001s","source":"x"}': ("\x01", "x"), '{"light":{"a":1.50},"source":-0}': ('{"a":1.50}', "-0"), '{"light":"on"}]': None, "": None, None: None}
    df = spark.createDataFrame([(v,) for v in found], "value string")
    fields = df.select("value", jf.object_struct(F.col("value"), ["light", "source"]).alias("s"))
    assert {r.value: r.s and tuple(r.s) for r in fields.collect()} == found
    usual = fields._jdf.queryExecution().optimizedPlan().toString().rpartition("ELSE")[2]
    assert usual.count("from_json(") == 1
