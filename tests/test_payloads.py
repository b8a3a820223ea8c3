"""Golden vectors for payload redaction, builders, commands and notifications."""

import json

import pytest
from pyspark.sql import functions as F

from lampwire.functions import json as jf
from lampwire.functions import lenient as lf
from lampwire.operators import commands as cmd
from lampwire.operators import notifications, producers

TAB, LF = "\t", "\n"

# (input, router-style result, strict JSON result) for fields=["content"]
STRIP_VECTORS = [
    ('{"source":"mobile","light":"pisca","content":"hello"}',
     '{"light":"pisca","source":"mobile"}', '{"light":"pisca","source":"mobile"}'),
    ('{"source":"Web","light":"acende"}', '{"light":"acende","source":"Web"}', '{"light":"acende","source":"Web"}'),
    ('{"source":"mobile","light":"pisca","content":"https://example.com/a"}',
     '{"light":"pisca","source":"mobile"}', '{"light":"pisca","source":"mobile"}'),
    ('{"source":"mobile","light":"pisca","content":"a,b"}',
     '{"light":"pisca","source":"mobile"}', '{"light":"pisca","source":"mobile"}'),
    ('{"source":"mobile","light":"pisca","content":"x,pin:1234"}',
     '{"light":"pisca","pin":"1234","source":"mobile"}', '{"light":"pisca","source":"mobile"}'),
    ('{"source":"mobile","light":"pisca","content":"x,light:apaga"}',
     '{"light":"apaga","source":"mobile"}', '{"light":"pisca","source":"mobile"}'),
    ('{"n":1,"ok":true,"z":null}', '{"n":"1","ok":"true","z":"null"}', '{"n":"1","ok":"true","z":null}'),
    ('{"a":{"b":1,"c":2},"d":3}', '{"c":"2","d":"3"}', '{"a":"{\\"b\\":1,\\"c\\":2}","d":"3"}'),
    ('{"a":[1,2],"d":3}', '{"a":"[1","d":"3"}', '{"a":"[1,2]","d":"3"}'),
    ('{"t":"12:30","d":3}', '{"d":"3"}', '{"d":"3","t":"12:30"}'),
    ("{}", "{}", "{}"),
    ("", "{}", None),
    ("hello", "{}", None),
    (None, None, None),
    ("a:b:", '{"a":"b"}', None),
    ("a:", "{}", None),
    (":b", '{"":"b"}', None),
    ("a::b", "{}", None),
    ('{"a":""}', '{"a":""}', '{"a":""}'),
    ("{" + TAB + '"a" : " b "' + LF + "}", '{"a":" b "}', '{"a":" b "}'),
    ('{"Content":"x"}', '{"Content":"x"}', '{"Content":"x"}'),
    ('{"a":"x\\"y"}', '{"a":"x\\y"}', '{"a":"x\\"y"}'),
    ('{"a":1,"a":2}', '{"a":"2"}', None),
    ("a:b:" + LF, "{}", None),
]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(i, v) for i, (v, _, _) in enumerate(STRIP_VECTORS)]
    return spark.createDataFrame(rows, "i int, value string")


def test_strip_lenient_golden(vectors):
    got = dict(vectors.select("i", lf.strip_fields_lenient(F.col("value")).alias("s")).collect())
    for i, (_, lenient, _) in enumerate(STRIP_VECTORS):
        assert got[i] == lenient, (i, STRIP_VECTORS[i][0], got[i])


def test_strip_json_golden(vectors):
    got = dict(vectors.select("i", jf.strip_fields_json(F.col("value")).alias("s")).collect())
    for i, (_, _, strict) in enumerate(STRIP_VECTORS):
        if strict is None:
            assert got[i] is None, (i, got[i])
        else:
            assert json.loads(got[i]) == json.loads(strict), (i, got[i])
            assert list(json.loads(got[i])) == sorted(json.loads(strict)), i


def test_render_equals_lenient_without_fields(vectors):
    rows = vectors.select(
        lf.render_fields(lf.extract_fields(F.col("value"))).alias("r"),
        lf.strip_fields_lenient(F.col("value"), fields=()).alias("s")).collect()
    assert all(r.r == r.s for r in rows)


def test_trailing_text_and_non_standard_json_rejected(spark):
    # made-up malformed payloads
    bad = ['{"a":1} x', '{"a":1}]', '{"a":1},0]', '{"a":1} {"b":2}', "{'a':1}", '{"a":NaN}',
           '{"a":1,}', '[1,2]', '"text"', '{"a":01}']
    df = spark.createDataFrame([(b,) for b in bad], "value string")
    assert all(r[0] is False for r in df.select(jf.is_json_object(F.col("value"))).collect())
    good = spark.createDataFrame([(' {"a":1}\n',), ('{"a":{"b":[1,{"c":null}]}}',)], "value string")
    assert all(r[0] for r in good.select(jf.is_json_object(F.col("value"))).collect())


def test_nested_values_keep_characters_as_written(spark):
    df = spark.createDataFrame([('{"p":{"c":"café \U0001F600","n":[1,"\U0001F6AA"]},"q":"\U0001F600"}',)],
                               "value string")
    m = df.select(jf.json_fields(F.col("value")).alias("m")).first().m
    assert m["p"] == '{"c":"café \U0001F600","n":[1,"\U0001F6AA"]}'
    assert m["q"] == "\U0001F600"


def test_builders(spark):
    scans = spark.createDataFrame([(1, "d", None, "hello"), (2, "d", None, ""), (3, "d", None, None)],
                                  "scan_id long, device_id string, scanned_at timestamp_ntz, content string")
    out = {r.scan_id: r.value for r in producers.scan_events(scans).collect()}
    assert out == {1: '{"source":"mobile","light":"pisca","content":"hello"}',
                   2: '{"source":"mobile","light":"pisca","content":""}'}
    reqs = spark.createDataFrame(
        [(1, "hello", None), (2, "", "acende"), (3, None, "apaga"), (4, "  ", "")],
        "request_id long, content string, light string").selectExpr(
        "request_id", "cast(null as timestamp_ntz) as received_at", "'d' as device_id",
        "'light-control-topic' as topic", "light", "content")
    out = {r.request_id: r.value for r in producers.web_commands(reqs).collect()}
    assert out == {1: '{"source":"Web","light":"pisca","content":"hello"}',
                   2: '{"source":"Web","light":"acende"}',
                   3: '{"source":"Web","light":"apaga"}',
                   4: '{"source":"Web","light":"","content":"  "}'}


def test_one_device_command_sequence(spark):
    values = ['{"source":"Web","light":"acende"}', '{"source":"Web","light":"APAGA"}', '{"source":"Web"}',
              '{"source":"Web","light":"pisca"}', '{"source":"Web","light":"apaga"}']
    rows = [(f"light-control-topic:0:{i}", "dev-1", i, v) for i, v in enumerate(values)]
    light = spark.createDataFrame(rows, "msg_id string, device_id string, offset long, value string") \
        .withColumn("timestamp", F.to_timestamp_ntz(F.lit("2024-03-01 00:00:00")))
    acts = cmd.actuator_actions(light)
    got = {r.offset: (r.action, r.error) for r in acts.collect()}
    assert got == {0: ("on", None), 1: ("none", None), 2: (None, "missing_field"), 3: ("blink", None),
                   4: ("off", None)}
    sched = cmd.torch_schedule(acts).groupBy("msg_id").count().collect()
    assert sorted(r["count"] for r in sched) == [1, 1, 6]
    timeline = {r.seq: (r.light, r.torch_on) for r in cmd.torch_state_timeline(acts).collect()}
    assert timeline == {1: ("acende", True), 2: ("APAGA", True), 3: ("pisca", False), 4: ("apaga", False)}
    state = cmd.device_state(acts).first()
    assert (state.light, state.torch_on, state.commands) == ("apaga", False, 4)


def test_notifications(spark):
    rows = [(0, '{"body":"saved"}'), (1, '{"body":null}'), (2, '{"source":"Web","light":"pisca"}'),
            (3, "hello"), (4, '{"body":{"code":5}}'), (5, None)]
    df = spark.createDataFrame(rows, "offset long, value string").selectExpr(
        "0 as partition", "offset", "cast(null as timestamp_ntz) as timestamp", "'web-notification-topic' as topic",
        "value")
    got = {r.offset: (r.message, r.error) for r in notifications.notification_feed(df).collect()}
    assert got == {0: ("saved", None), 1: (None, None), 2: (None, "missing_body"), 3: (None, "not_json"),
                   4: ('{"code":5}', None), 5: (None, "not_json")}


def test_rejects_per_stage_equal_each_jobs_error_rows(spark, sf001):
    from lampwire.plans import bus, devices, edge, ops
    rejects = {r.stage: r["count"] for r in ops.payload_rejects(spark, sf001).groupBy("stage").count().collect()}
    expected = {
        "bridge_in": edge.bridge_ingest_scans(spark, sf001).where("error is not null").count(),
        "archive": bus.archive_saved_messages(spark, sf001).where("error is not null").count(),
        "actuator": devices.actuator_actions(spark, sf001).where("error is not null").count(),
        "notification": bus.notification_feed(spark, sf001).where("error is not null").count(),
    }
    assert rejects == {k: v for k, v in expected.items() if v}
