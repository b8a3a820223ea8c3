"""Reports with hand-written expected rows."""

import datetime as dt

from lampwire import schemas
from lampwire.operators import commands, delivery
from lampwire.plans import ops


def test_last_blink_is_not_cut_at_the_end_of_the_report(spark):
    at = dt.datetime(2024, 3, 31, 23, 59, 59)
    rows = spark.createDataFrame(
        [("m1", "d1", at, 1, "Web", "pisca", "blink", None)],
        "msg_id string, device_id string, timestamp timestamp_ntz, offset long, source string, light string, action string, error string")
    got = {(str(r.day), r.on_ms) for r in commands.torch_on_time(rows).collect()}
    assert got == {("2024-03-31", 500), ("2024-04-01", 1000)}


def test_audit_has_a_row_for_silent_stages(spark, tmp_path):
    """Made-up records on the save topic only."""
    spark.createDataFrame(
        [(schemas.SAVE_TOPIC, 0, 1, dt.datetime(2024, 3, 1), None, '{"source":"Web","light":"acende"}', "d1")],
        "topic string, partition int, offset long, timestamp timestamp, key string, value string, device_id string"
    ).write.parquet(f"{tmp_path}/bus_records.parquet")
    spark.createDataFrame(
        [], "landing_id long, device_id string, device_topic string, received_at timestamp, qos int, retained boolean, "
            "dup boolean, payload binary").write.parquet(f"{tmp_path}/device_messages.parquet")
    got = {r.stage: (r.messages, r.bad) for r in ops.audit_tap(spark, str(tmp_path)).collect()}
    assert got == {schemas.SCAN_TOPIC: (0, 0), schemas.SOURCE_DB_TOPIC: (0, 0), schemas.SAVE_TOPIC: (1, 0),
                   schemas.SOURCE_LIGHT_TOPIC: (1, 0), schemas.LIGHT_TOPIC: (1, 0), "archive": (1, 0),
                   "bridge_out": (1, 0), "bridge_in": (0, 0)}


def test_delivery_report_shuffles_ranked_latencies_once(spark):
    """No join follows the ranks but the last one, of a row per topic."""
    at = dt.datetime(2024, 3, 1)
    sent = spark.createDataFrame([("a:0:1", "a", at), ("a:0:2", "a", at), ("a:0:3", "a", at), ("b:0:1", "b", at)],
                                 "msg_id string, entry_topic string, timestamp timestamp_ntz")
    got = [("a:0:1", 10), ("a:0:1", 90), ("a:0:2", 20), ("x", 5), ("x", 6)]
    receipts = spark.createDataFrame([(m, at + dt.timedelta(milliseconds=ms)) for m, ms in got], "msg_id string, received_at timestamp_ntz")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = delivery.delivery_report(sent, receipts)
        plan = report._jdf.queryExecution().executedPlan().toString()
        rows = {tuple(r) for r in report.collect()}
        silent = {tuple(r) for r in delivery.delivery_report(sent, receipts.limit(0)).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows == {("a", 3, 2, 1, 1, 0, 15.0, 19.9), ("b", 1, 0, 1, 0, 0, None, None), (None, 0, 0, 0, 0, 2, None, None)}
    assert plan.count("SortMergeJoin") == 1
    assert silent == {("a", 3, 0, 3, 0, 0, None, None), ("b", 1, 0, 1, 0, 0, None, None)}
