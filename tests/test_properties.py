"""Properties of forwarding and redaction over generated payloads."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lampwire import schemas
from lampwire.functions import json as jf
from lampwire.functions import lenient as lf
from lampwire.operators import routing

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
objects = st.dictionaries(st.sampled_from(["source", "light", "content", "pin", "Content", "a"]),
                          st.one_of(texts, st.integers(-5, 5), st.booleans(), st.none()), max_size=5)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(objects, min_size=1, max_size=8), texts)
def test_strict_redaction_never_depends_on_content(spark, payloads, other_content):
    rows = []
    for i, obj in enumerate(payloads):
        rows.append((i, json.dumps(obj)))
        swapped = dict(obj)
        if "content" in swapped:
            swapped["content"] = other_content
        rows.append((i, json.dumps(swapped)))
    df = spark.createDataFrame(rows, "i int, value string")
    out = df.select("i", jf.strip_fields_json(F.col("value")).alias("s")).collect()
    by_i = {}
    for r in out:
        by_i.setdefault(r.i, set()).add(r.s)
    assert all(len(v) == 1 for v in by_i.values())
    for obj, r in zip(payloads, sorted(by_i.items())):
        expected = {k: (json.dumps(v) if not isinstance(v, str) and v is not None else v)
                    for k, v in obj.items() if k != "content"}
        assert json.loads(next(iter(r[1]))) == expected


@SETTINGS
@given(st.lists(st.one_of(texts, st.none()), max_size=12))
def test_redaction_keeps_one_row_per_row(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    out = df.select(jf.strip_fields_json(F.col("value")), lf.strip_fields_lenient(F.col("value")))
    assert out.count() == len(values)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(texts, st.none()), st.one_of(texts, st.none())), max_size=10))
def test_forward_keeps_the_multiset_of_keys_and_values(spark, pairs):
    rows = [(schemas.SCAN_TOPIC, 0, i, None, k, v, "d") for i, (k, v) in enumerate(pairs)]
    rows += [("other", 0, 0, None, "k", "v", "d")]
    df = spark.createDataFrame(rows, schemas.BUS_RECORDS)
    out = routing.forward(df, schemas.SCAN_TOPIC, schemas.SOURCE_DB_TOPIC).collect()
    assert sorted((r.key or "", r.value or "") for r in out) == sorted((k or "", v or "") for k, v in pairs)
    assert all(r.topic == schemas.SOURCE_DB_TOPIC for r in out)


def _router_fields(value):
    """Plain-Python statement of the router's parsing, written from its description."""
    if value is None:
        return None
    fields = {}
    for piece in value.replace("{", "").replace("}", "").split(","):
        parts = piece.split(":")
        while parts and parts[-1] == "":
            parts.pop()
        if len(parts) != 2:
            continue

        def clean(s):
            i, j = 0, len(s)
            while i < j and ord(s[i]) <= 0x20:
                i += 1
            while j > i and ord(s[j - 1]) <= 0x20:
                j -= 1
            return s[i:j].replace('"', "")
        fields[clean(parts[0])] = clean(parts[1])
    return fields


router_text = st.text(alphabet=st.sampled_from(list('ab"{}:, \t\n\x01é')), max_size=40)


@SETTINGS
@given(st.lists(st.one_of(router_text, st.none()), min_size=1, max_size=10))
def test_router_parsing_matches_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = {r.i: r.f for r in df.select("i", lf.extract_fields(F.col("value")).alias("f")).collect()}
    rendered = {r.i: r.s for r in df.select("i", lf.strip_fields_lenient(F.col("value"), ()).alias("s")).collect()}
    for i, v in enumerate(values):
        expected = _router_fields(v)
        assert got[i] == expected, (v, got[i], expected)
        if expected is None:
            assert rendered[i] is None
        else:
            body = ",".join(f'"{k}":"{expected[k]}"' for k in sorted(expected))
            assert rendered[i] == "{" + body + "}"
