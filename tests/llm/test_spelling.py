"""Spelling variants against a brute-force version, on invented words."""

import random

import pytest

from lampwire.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def _expected(words, min_length, min_count, ratio):
    count = {w: words.count(w) for w in set(words) if w is not None and len(w) >= min_length}
    count = {w: n for w, n in count.items() if n >= min_count}
    near = {w: sorted((-count[v], v) for v in count if _near(w, v)) for w in count}
    form = {w: x[0][1] if x and -x[0][0] >= ratio * count[w] else None for w, x in near.items()}
    out = set()
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, count[w], len(near[w]), count[form[w]] if form[w] else None))
    return out


@pytest.mark.parametrize("automaton_words", [50_000, 30, 3])
def test_variants(spark, monkeypatch, automaton_words):
    monkeypatch.setattr(spelling, "AUTOMATON_WORDS", automaton_words)
    draw = random.Random(8)
    words = ["".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(1500)]
    words += ["aaaaa"] * 700 + ["aaaa"] * 60 + ["aaa"] * 5 + ["aaaaaa"] * 2 + ["", None, "x" * 5000, "x" * 5000, "x" * 4999]
    got = spelling.spelling_variants(spark.createDataFrame([(w, "1", "2") for w in words], "word string, n string, at string"), 3, 2, 4).collect()
    want = _expected(words, 3, 2, 4)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(r.form and r.root != r.form for r in got)


def test_word_runs(spark):
    docs = spark.createDataFrame([(1, "Ab-cÉıd 9xÿ"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(map(tuple, spelling.word_runs(docs).collect())) == [(1, "ab"), (1, "cÉ"), (1, "d"), (1, "xÿ")]
    assert spelling.spelling_variants(spelling.word_runs(docs.where("doc_id > 1"))).count() == 0
