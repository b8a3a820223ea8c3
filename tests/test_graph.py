"""Route reachability and cycle detection on made-up route tables."""

import datetime as dt
from lampwire.operators import routing
from lampwire.plans import bus


def _routes(spark, rows):
    return spark.createDataFrame(
        [(i + 1, s, d, t, [], e) for i, (s, d, t, e) in enumerate(rows)],
        "route_id int, src_topic string, dst_topic string, transform string, drop_fields array<string>, "
        "enabled boolean")


def _record(topic, offset, value):
    return (topic, 0, offset, dt.datetime(2024, 3, 1), None, value, "dev-1")


def test_four_hops_are_the_router(spark, sf001):
    """With the chain's routes alone, configured routing equals the fixed router."""
    columns = ["msg_id", "topic", "entry_topic", "partition", "offset", "timestamp", "key", "device_id", "value"]
    configured, fixed = bus.route_by_config(spark, sf001).select(columns), bus.route_topics(spark, sf001).select(columns)
    assert configured.exceptAll(fixed).isEmpty() and fixed.exceptAll(configured).isEmpty()
