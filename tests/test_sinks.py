"""Batch sinks: reruns of append-only jobs add nothing twice; topic overwrites are per topic."""

import os

from lampwire import jobs, sinks
from lampwire.plans import bus, edge


def test_archive_rerun_appends_nothing_twice(spark, sf001, tmp_path):
    out = str(tmp_path / "archive")
    jobs.run(spark, "archive_saved_messages", sf001, out, mode="append")
    first = spark.read.parquet(os.path.join(out, "ok")).count()
    jobs.run(spark, "archive_saved_messages", sf001, out, mode="append")
    again = spark.read.parquet(os.path.join(out, "ok"))
    assert again.count() == first == again.select("msg_id").distinct().count()
    assert spark.read.parquet(os.path.join(out, "rejects")).where("error is null").count() == 0


def test_topic_overwrite_replaces_only_present_topics(spark, tmp_path):
    path = str(tmp_path / "topics")
    a = spark.createDataFrame([("t1", 1), ("t2", 2)], "topic string, v int")
    sinks.write_topics(a, path, mode="overwrite")
    sinks.write_topics(spark.createDataFrame([("t1", 3)], "topic string, v int"), path, mode="overwrite")
    got = sorted((r.topic, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("t1", 3), ("t2", 2)]


def test_append_to_missing_and_empty_folders(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1)], "id string, v int")
    (tmp_path / "empty").mkdir()
    for folder in ("missing", "empty"):
        for _ in range(2):
            sinks.append_new(rows, str(tmp_path / folder), "id")
        assert spark.read.parquet(str(tmp_path / folder)).count() == 1


def test_two_jobs_write_one_topic(spark, sf001, tmp_path):
    """Both jobs' rows survive, a rerun adds nothing, and null and empty names stay apart."""
    path = str(tmp_path / "topics")
    for job in ("forward_topic", "publish_web_commands", "forward_topic", "publish_web_commands"):
        jobs.run(spark, job, sf001, path)
    stored = sinks.read_topics(spark, path)
    posts = edge.publish_web_commands(spark, sf001)
    forwarded = bus.forward_topic(spark, sf001)
    assert stored.count() == posts.count() + forwarded.count()
    got = {r.topic: r["count"] for r in stored.where("request_id is not null").groupBy("topic").count().collect()}
    assert got == {r.topic: r["count"] for r in posts.groupBy("topic").count().collect()} and {None, ""} <= set(got)
    assert sinks.read_topics(spark, path, None).where("topic is not null").isEmpty()
    assert sinks.read_topics(spark, path, "").count() == got[""]
