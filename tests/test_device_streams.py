"""The bridge and the whole bus as streams: any number of batches and restarts give the batch result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lampwire import schemas
from lampwire.streaming import devices

T0 = dt.datetime(2024, 3, 1, 12)
SCAN = b'{"source":"mobile","light":"pisca","content":"caf\xc3\xa9"}'
# made-up messages and posts, in the order in which they land
MESSAGES = [[(1, "dev-1", "qr-code-read-topic", T0, 1, False, False, SCAN), (2, None, "qr-code-read-topic", T0, 0, False, False, b"\xff"),
             (3, "dev-1", "sensors/lux", T0, 0, False, False, b"7")],
            [(4, "dev-1", "qr-code-read-topic", T0, 1, True, False, SCAN), (5, "dev-2", "qr-code-read-topic", T0, 1, False, False, None),
             (6, "dev-2", "qr-code-read-topic", T0, 1, False, False, b"no json")]]
REQUESTS = [[(1, T0, "s", "dev-1", "light-control-topic", "acende", None), (2, T0, "s", "dev-1", "save-data-db-topic", None, "note")],
            [(3, T0, "s", None, "save-data-dp-topic", None, "x"), (4, T0, "s", "dev-3", "source-light-topic", "apaga", "kept")]]
RECORDS = [[("light-control-topic", 0, 0, T0, None, '{"source":"Web","light":"acende"}', "dev-1"),
            ("save-data-db-topic", 0, 0, T0, None, "no json", "dev-1")],
           [("light-control-topic", 0, 0, T0, None, '{"source":"Web","light":"acende"}', "dev-1"),
            ("qr-code-content-topic", 0, 0, T0, None, '{"light":"pisca","content":"a"}', "dev-2"), ("test", 0, 0, T0, None, "x", "dev-2")]]


def _land(spark, folder, drops, schema, number):
    spark.createDataFrame(drops[number], schema).coalesce(1).write.parquet(f"{folder}/drop={number}")
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(folder))


def _rows(df, columns):
    return sorted(map(repr, df.select(columns).collect()))


def test_bridge_restarts(spark, tmp_path):
    for number in (0, 1):
        messages = _land(spark, tmp_path / "messages", MESSAGES, schemas.DEVICE_MESSAGES, number)
        records = _land(spark, tmp_path / "records", RECORDS, schemas.BUS_RECORDS, number)
        for _ in range(2):  # the second run finds nothing new
            devices.run_bridge(messages, records, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    want = {"in": devices.bridge_in(spark.createDataFrame(sum(MESSAGES, []), schemas.DEVICE_MESSAGES)),
            "out": devices.bridge_out(spark.createDataFrame(sum(RECORDS, []), schemas.BUS_RECORDS))}
    for name, rows in want.items():
        got = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert _rows(got, rows.columns) == _rows(rows, rows.columns)
        assert got.where("rejected != (error is not null)").count() == 0
    assert {(r.id, r.error) for r in want["in"].collect()} == {("1", None), ("2", "invalid_utf8"), ("4", None), ("5", "null_payload"), ("6", None)}
    assert {(r.id, r.value, r.error) for r in want["out"].collect()} == {
        ("light-control-topic:0:0", '{"source":"Web","light":"acende"}', None), ("save-data-db-topic:0:0", None, "null_value"),
        ("qr-code-content-topic:0:0", '{"light":"pisca"}', None)}


def test_one_direction_fails_alone(spark, tmp_path):
    messages = _land(spark, tmp_path / "messages", MESSAGES, schemas.DEVICE_MESSAGES, 0)
    records = _land(spark, tmp_path / "records", RECORDS, schemas.BUS_RECORDS, 0)
    broken = records.withColumn("value", F.raise_error(F.lit("broken for this test")).cast("string"))
    with pytest.raises(RuntimeError, match="out: .*broken"):
        devices.run_bridge(messages, broken, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert spark.read.parquet(f"{tmp_path}/out/in").count() == 2
    devices.run_bridge(messages, records, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert [spark.read.parquet(f"{tmp_path}/out/{name}").count() for name in ("in", "out")] == [2, 2]


def test_bus_restarts(spark, tmp_path):
    for number in (0, 1):
        messages = _land(spark, tmp_path / "messages", MESSAGES, schemas.DEVICE_MESSAGES, number)
        requests = _land(spark, tmp_path / "requests", REQUESTS, schemas.WEB_REQUESTS, number)
        for _ in range(2):
            devices.run_bus(messages, requests, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    got = [(r.msg_id, r.endpoint, r.source, r.light, r.content, r.action, r.error) for r in spark.read.parquet(f"{tmp_path}/out").collect()]
    scan = ("mobile", "pisca")
    assert sorted(got, key=repr) == sorted([
        ("mqtt:1", "archive", *scan, "caf\xe9", None, None), ("mqtt:1", "device", *scan, None, "blink", None),
        ("mqtt:4", "archive", *scan, "caf\xe9", None, None), ("mqtt:4", "device", *scan, None, "blink", None),
        ("mqtt:2", "none", None, None, None, None, "invalid_utf8"), ("mqtt:5", "none", None, None, None, None, "null_payload"),
        ("mqtt:6", "archive", None, None, None, None, "not_an_object"), ("mqtt:6", "device", None, None, None, None, "not_json"),
        ("web:1", "device", "Web", "acende", None, "on", None),
        ("web:2", "archive", "Web", "pisca", "note", None, None), ("web:2", "device", "Web", "pisca", None, "blink", None),
        ("web:4", "device", "Web", "apaga", None, "off", None)], key=repr)
