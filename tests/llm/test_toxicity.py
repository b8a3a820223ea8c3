"""Toxicity scores on held-out documents.  All texts, insults included, are invented for these tests."""

import random
import zlib

import numpy as np
import pytest

from lampwire.llm import toxicity

DOCS, LABELS = "doc_id long, text string, toxic string, score string", "doc_id long, toxic int, quality int"


@pytest.fixture(scope="module")
def scored(spark):
    draw = random.Random(2)
    calm = ["".join(draw.choices("abcdefghilmnoprstuvwy", k=draw.randint(3, 8))) for _ in range(600)]
    rude = ["blockhead", "nitwit", "dumbbell"]
    docs, labels = [], []
    for i in range(500):
        words, bad = draw.choices(calm, k=draw.randint(5, 120)), i % 4 == 0
        if bad:
            words[draw.randrange(len(words))] = draw.choice(rude)
        docs.append((i, " ".join(words), "x", "y"))
        labels.append((i, int(bad), 1))
    plain = " ".join(calm[:50])
    docs += [(1000, plain, None, None), (1001, f"{plain} block*head {plain}", None, None), (1002, f"{plain} n i t w i t {plain}", None, None),
             (1003, None, None, None), (1004, "", None, None), (None, "nitwit", None, None), (1005, f"{plain} " * 400 + "dumbbell", None, None),
             (0, docs[0][1], None, None)]
    labels += [labels[0], (9999, 1, 1), (None, 1, 1), (5000, None, 0)]
    rows = toxicity.score_toxicity(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)).collect()
    assert len(rows) == len(docs)
    return rows


def test_held_out_accuracy(scored):
    held = [r for r in scored if r.doc_id is not None and r.doc_id < 500 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert all(r.held_out for r in held) and len(held) > 60
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.95


def test_disguised_insults_and_odd_texts(scored):
    got = {r.doc_id: r.predicted for r in scored}
    assert got == got | {1000: 0, 1002: 1, 1003: 0, 1004: 0, None: 1, 1005: 1}
    score = {r.doc_id: r.score for r in scored}
    assert score[1001] > 5 * score[1000]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)


def test_sums_are_those_of_the_kernel():
    """Weights of all sequences give the same as the kernel with each landmark."""
    landmarks = toxicity.Landmarks(["nitwit", "calm", "a"])
    normal = np.array([1.0, -2.0, 0.5])
    for text in ("a nit-wit", "calm", "nitwitnitwit"):
        given = toxicity.letters(text)[:toxicity.PASSAGE]
        padded = np.pad(given, (0, toxicity.PASSAGE - len(given)))
        assert np.isclose(landmarks.features(padded[None])[0] @ normal, toxicity.passage_sums(given, landmarks.weights(normal))[0], atol=1e-5)


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "nitwit", "", "")], DOCS)
    for labels, score in (([], 0.0), ([(1, 0, 1)], 0.0), ([(1, 1, 1)], 1.0)):
        assert [r.score for r in toxicity.score_toxicity(docs, spark.createDataFrame(labels, LABELS)).collect()] == [score]
    assert toxicity.score_toxicity(docs.limit(0), spark.createDataFrame([], LABELS)).count() == 0
