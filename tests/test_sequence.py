"""The skew-safe ordered scan equals a plain window, also when one key is hot."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lampwire.operators.sequence import exact_percentiles, running_scan


def _rows(n_hot=900, n_cold=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n_hot):
        # made-up device and values; many ties in the first order column
        rows.append(("hot", rnd.randint(0, 50), i, rnd.choice([None, "on", "off"]), float(rnd.randint(0, 99))))
    for i in range(n_cold):
        rows.append((f"d{i % 17}", rnd.randint(0, 50), i, rnd.choice([None, "blink"]), float(rnd.random())))
    rows.append((None, 1, 1, "on", 1.0))
    rows.append((None, 1, 2, None, 2.0))
    return rows


def test_running_scan_matches_window_with_hot_key(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, o long, s string, v double")
    got = running_scan(df, ["k"], ["t", "o"], last_before={"lb": "s"}, max_before={"mb": "v"}, sum_before={"sb": "t"},
                       seq_col="seq", rows_per_piece=40)
    w = Window.partitionBy("k").orderBy("t", "o")
    wb = w.rowsBetween(Window.unboundedPreceding, -1)
    ref = df.select("k", "o", F.row_number().over(w).alias("seq"), F.last("s", True).over(wb).alias("lb"),
                    F.max("v").over(wb).alias("mb"), F.coalesce(F.sum("t").over(wb), F.lit(0)).alias("sb"))
    a = sorted((r.k or "", r.o, r.seq, r.lb, r.mb, r.sb) for r in got.collect())
    b = sorted((r.k or "", r.o, r.seq, r.lb, r.mb, r.sb) for r in ref.collect())
    assert a == b


def test_exact_percentiles_match_numpy(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, o long, s string, v double")
    got = exact_percentiles(df, ["k"], "v", {"p50": 0.5, "p99": 0.99}, rows_per_piece=50).collect()
    data = {}
    for k, _, _, _, v in _rows():
        data.setdefault(k, []).append(v)
    assert len(got) == len(data)
    for r in got:
        vals = np.array(data[r.k])
        assert r["count"] == len(vals)
        assert abs(r.p50 - np.percentile(vals, 50)) < 1e-9
        assert abs(r.p99 - np.percentile(vals, 99)) < 1e-9


def test_hot_key_is_cut_into_bounded_pieces(spark):
    from lampwire.operators.sequence import PIECE, _with_pieces
    # made-up skew: one key holds a third of the rows
    rows = [("hot", i, i) for i in range(3000)] + [(f"k{i % 500}", i, i) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, t long, o long")
    pieces, hot_pieces = _with_pieces(df, ["k"], ["t", "o"], rows_per_piece=200)
    assert hot_pieces > 0
    sizes = pieces.groupBy("k", PIECE).count().collect()
    hot = [r["count"] for r in sizes if r.k == "hot"]
    assert len(hot) >= 10 and max(hot) <= 2 * 200
    assert all(r[PIECE] == 0 for r in sizes if r.k != "hot")
