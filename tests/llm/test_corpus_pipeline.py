"""Stages of the corpus pipeline on small invented rows."""

import random

import pytest

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix])
def test_rows_given_twice(spark, stage):
    """A stage gives the same rows whether or not some of its input is repeated."""
    draw = random.Random(6)
    rows = [(i, " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(30)), "en", "ab"[i % 2], 179) for i in range(12)]
    rows.append((12, None, None, None, None))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    once, twice = (sorted(map(repr, stage(spark, spark.createDataFrame(given, schema), "").collect()))
                   for given in (rows, rows + rows[:3] + rows[:1] + rows[12:]))
    assert twice == once and len(once) >= 12
