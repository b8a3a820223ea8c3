"""Hard negatives against a brute-force version, on small invented vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lampwire.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, rank string, anchor_id string"


def _vectors():
    draw = random.Random(4)
    rows = []
    for i in range(400):
        base = [1.0 if j == i % 3 else 0.1 for j in range(6)]
        rows.append((i, [x + draw.gauss(0, 0.4) for x in base], draw.choice([i % 3, i % 3, 0, 1])))
    rows += [(400 + i, rows[0][1], i % 2) for i in range(30)]  # ties
    rows += [(500, [], 0), (501, None, 0), (502, [1.0, None], 1), (503, [float("nan")], 1), (504, [float("inf")], 1), (505, [1.0], None),
             (506, [2.0**31] * 2, 1), (507, [2.0**31, -5.5], 0), (508, [2.0**31 - 3], 1), (None, [1.0], 1), (510, [-1.0] * 6, 9), (520, [-2.0] * 6, 9)]
    return rows


def _expected(rows, positives, negatives, percent):
    kept = {}
    for i, v, label in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            kept[i] = ([math.floor(256 * x) for x in v], label)
    out = set()
    for a in (i for i in kept if i % 10 == 0):
        score = {i: max(1 - 2**63, min(2**63 - 1, sum(x * y for x, y in zip(kept[a][0], v, strict=False)))) for i, (v, _) in kept.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if kept[i][1] == kept[a][1]][:positives]:
            fit = [i for i in order if kept[i][1] != kept[a][1] and percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(fit[:negatives])}
    return out


@pytest.mark.parametrize("positives, negatives, percent, pass_bytes", [(5, 5, 80, 16_000_000), (3, 2, 95, 1500)])
def test_hard_negatives(spark, monkeypatch, positives, negatives, percent, pass_bytes):
    monkeypatch.setattr(hard_negatives, "PASS_BYTES", pass_bytes)
    rows = _vectors()
    frame = spark.createDataFrame([(*r, "1", "2", "3") for r in rows + rows[:5] + rows[399:401]], SCHEMA).repartition(3)
    got = hard_negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0, positives, negatives, percent).collect()
    want = _expected(rows, positives, negatives, percent)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 50


def test_no_vectors(spark):
    assert hard_negatives.mine_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
