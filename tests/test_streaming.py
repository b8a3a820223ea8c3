"""Streaming jobs over several landed drops with restarts equal the batch jobs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lampwire import schemas
from lampwire.operators import archive, commands, routing
from lampwire.plans import streams
from lampwire.streaming import router

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _record(topic, part, off, minutes, value, device="dev-1", key=None):
    return (topic, part, off, T0 + dt.timedelta(minutes=minutes), key, value, device)


# made-up landed records: three drops, a copy landing in a later drop, a late record,
# malformed and null values, and an unrouted topic
DROPS = [
    [_record("qr-code-content-topic", 0, 0, 0, '{"source":"mobile","light":"pisca","content":"a,pin:1"}'),
     _record("light-control-topic", 0, 0, 1, '{"source":"Web","light":"acende"}'),
     _record("save-data-db-topic", 1, 0, 2, '{"source":"Web","light":"apaga","content":"x"}', "dev-2"),
     _record("web-notification-topic", 0, 0, 3, '{"body":"saved"}')],
    [_record("light-control-topic", 0, 1, 30, '{"source":"Web","light":"apaga"}'),
     _record("light-control-topic", 0, 0, 1, '{"source":"Web","light":"acende"}'),  # copy of drop 1
     _record("save-data-db-topic", 1, 1, 4, "not json", "dev-2"),
     _record("save-data-dp-topic", 0, 0, 5, '{"source":"Web","light":"pisca"}')],
    [_record("light-control-topic", 0, 2, 10, '{"source":"Web","light":"pisca"}'),  # late: older timestamp
     _record("source-light-topic", 0, 0, 11, None),
     _record("web-notification-topic", 0, 1, 12, '{"level":"warn"}'),
     _record("web-notification-topic", 0, 0, 3, '{"body":"saved"}')],
]


def _land(spark, base, upto):
    for i in range(upto):
        path = os.path.join(base, "landing", f"drop={i + 1}")
        if not os.path.exists(path):
            spark.createDataFrame(DROPS[i], schemas.BUS_RECORDS).coalesce(1).write.parquet(path)


def _stream(spark, base):
    return (spark.readStream.schema(schemas.BUS_RECORDS).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", "1").parquet(os.path.join(base, "landing")))


def _batch(spark):
    return spark.createDataFrame([r for d in DROPS for r in d], schemas.BUS_RECORDS)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_route_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    base, out, ck = str(tmp_path), str(tmp_path / "out"), str(tmp_path / "ck")
    for upto in (1, 2, 3):
        _land(spark, base, upto)
        router.route_to_topics(_stream(spark, base), out, ck)
    got = spark.read.parquet(out)
    cols = list(schemas.MESSAGE_COLUMNS)
    assert _rows(got, cols) == _rows(routing.route_records(_batch(spark)), cols)


def test_route_stream_with_spread_copies(spark, tmp_path):
    base, out, ck = str(tmp_path), str(tmp_path / "out"), str(tmp_path / "ck")
    for upto in (2, 3):
        _land(spark, base, upto)
        router.route_to_topics(_stream(spark, base), out, ck, spread_copies=True)
    cols = list(schemas.MESSAGE_COLUMNS)
    assert _rows(spark.read.parquet(out), cols) == _rows(routing.route_records(_batch(spark)), cols)


def test_route_by_batch_tags_runs(spark, tmp_path):
    base, out, ck = str(tmp_path), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, base, 1)
    router.route_by_batch(_stream(spark, base), out, ck, tag={"run": 1})
    _land(spark, base, 3)
    router.route_by_batch(_stream(spark, base), out, ck, tag={"run": 2})
    got = spark.read.parquet(out)
    per_msg = got.groupBy("msg_id").agg(F.count_distinct("run").alias("runs")).collect()
    assert all(r.runs == 1 for r in per_msg)
    cols = list(schemas.MESSAGE_COLUMNS)
    assert _rows(got, cols) == _rows(routing.route_records(_batch(spark)), cols)


def test_archive_stream_matches_batch(spark, tmp_path):
    base, ck = str(tmp_path), str(tmp_path / "ck")
    docs, rejects = str(tmp_path / "docs"), str(tmp_path / "rejects")
    for upto in (2, 3):
        _land(spark, base, upto)
        router.archive_to_collection(_stream(spark, base), docs, rejects, ck)
    expected = archive.archive_documents(routing.topic_rows(routing.route_records(_batch(spark)),
                                                            schemas.SAVE_TOPIC))
    cols = ["msg_id", "source", "light", "content", "error"]
    got = spark.read.parquet(docs).unionByName(spark.read.parquet(rejects))
    assert _rows(got, cols) == _rows(expected, cols)
    assert spark.read.parquet(rejects).count() == 1


def test_device_state_stream_ignores_arrival_order(spark, tmp_path):
    base, out, ck = str(tmp_path), str(tmp_path / "state"), str(tmp_path / "ck")
    for upto in (1, 3):
        _land(spark, base, upto)
        router.device_state_updates(_stream(spark, base), out, ck)
    got = router.current_device_state(spark, out)
    light = routing.topic_rows(routing.route_records(_batch(spark)), schemas.LIGHT_TOPIC)
    expected = commands.device_state(commands.actuator_actions(light))
    cols = ["device_id", "source", "light", "torch_on", "commands"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_notification_stream_serves_each_record_once(spark, tmp_path):
    base, out, ck = str(tmp_path), str(tmp_path / "feed"), str(tmp_path / "ck")
    for upto in (1, 3):
        _land(spark, base, upto)
        router.serve_notifications(_stream(spark, base), out, ck)
    got = _rows(spark.read.parquet(out), ["offset", "message", "error"])
    assert got == [(0, "saved", None), (1, None, "missing_body")]


def test_fan_out_gives_each_subscriber_the_whole_topic(spark, tmp_path):
    base = str(tmp_path)
    outs = {s: str(tmp_path / s) for s in ("archive", "strip_hop")}
    cks = {s: str(tmp_path / f"ck-{s}") for s in outs}
    _land(spark, base, 2)
    router.fan_out_subscribers(_stream(spark, base), {"archive": outs["archive"]}, cks)
    _land(spark, base, 3)
    router.fan_out_subscribers(_stream(spark, base), outs, cks)
    expected = _rows(routing.topic_rows(routing.route_records(_batch(spark)), schemas.SAVE_TOPIC),
                     ["msg_id", "value"])
    for out in outs.values():
        assert _rows(spark.read.parquet(out), ["msg_id", "value"]) == expected


def test_streams_without_messages_to_route(spark, tmp_path):
    """Records on other topics only: nothing is routed, and the result is an empty table."""
    rows = spark.createDataFrame([_record("test", 0, 1, 0, "a line")], schemas.BUS_RECORDS)
    rows.write.parquet(str(tmp_path / "bus_records.parquet"))
    for job in (streams.route_topics_stream, streams.resume_routing):
        assert job(spark, str(tmp_path)).collect() == []
