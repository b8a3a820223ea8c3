"""Sketch-based estimates stay inside their stated error bounds (checked against exact DuckDB answers)."""

import os

import duckdb
import pytest

from lampwire.plans import devices, ops


def _con(folder):
    con = duckdb.connect()
    for t in ("bus_records", "delivery_receipts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_devices_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(_con(folder).execute(
        "SELECT topic, count(DISTINCT device_id) FROM bus_records GROUP BY topic").fetchall())
    rows = ops.approx_distinct_devices(spark, folder).collect()
    assert {r.topic for r in rows} == set(exact)
    for r in rows:
        assert abs(r.devices - exact[r.topic]) <= 0.05 * exact[r.topic], (r.topic, r.devices, exact[r.topic])


def _rank_ok(values, est, p, tol=0.01):
    n = len(values)
    below = sum(v < est for v in values)
    at_or_below = sum(v <= est for v in values)
    return est in values and below <= (p + tol) * n and at_or_below >= (p - tol) * n


def test_payload_size_quantiles_rank_error(spark, sf001):
    sizes = {}
    for topic, size in _con(sf001).execute(
            "SELECT topic, strlen(value) FROM (SELECT DISTINCT topic, \"partition\", \"offset\", value "
            "FROM bus_records) WHERE value IS NOT NULL").fetchall():
        sizes.setdefault(topic, []).append(size)
    for r in ops.approx_payload_size_quantiles(spark, sf001).collect():
        vals = sizes[r.topic]
        assert r.n == len(vals) and r.max == max(vals)
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, est, p), (r.topic, p, est)


def test_delivery_latency_rank_error(spark, sf001):
    exact = {r.topic: r for r in ops.delivery_report(spark, sf001).collect()}
    lat = {}
    from lampwire.operators import delivery
    from lampwire.plans import bus
    for r in delivery.latencies(bus.light_control(spark, sf001),
                                spark.read.parquet(os.path.join(sf001, "delivery_receipts.parquet"))).collect():
        lat.setdefault(r.entry_topic, []).append(r.latency_ms)
    for r in ops.approx_delivery_latency(spark, sf001).collect():
        vals = lat[r.topic]
        assert r.received == exact[r.topic].received == len(vals)
        for p, est in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert _rank_ok(vals, est, p), (r.topic, p, est)


def test_heavy_devices_within_bounds(spark, sf001):
    counts = {r.device_id: r.n for r in devices.actuator_actions(spark, sf001)
              .where("device_id is not null").groupBy("device_id").count().withColumnRenamed("count", "n").collect()}
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    got = {r.device_id: r.est for r in devices.approx_heavy_devices(spark, sf001).collect()}
    assert len(got) <= 10
    for d, est in got.items():
        assert abs(est - counts[d]) <= 0.001 * total
        assert counts[d] >= tenth - 0.002 * total
    for d, c in counts.items():
        if c > tenth + 0.002 * total:
            assert d in got
