"""Strict JSON object handling for message payloads.

Spark's JSON readers are forgiving: ``from_json`` accepts single quotes and
NaN, keeps the last of repeated keys and, like ``parse_json``, ignores text
after the first value.  A payload counts as a JSON object here only when it is
exactly one strict JSON object with no repeated key:

* the first non-blank character is ``{``;
* ``from_json`` with single quotes and NaN switched off reads ``[v]`` as an
  array of one map, which rejects non-standard tokens and anything that follows
  the object (a stray ``,`` adds elements, other text is a syntax error);
* only a stray ``]`` can end that array early, so texts with a ``]`` must also
  give ``[v,0]`` two elements;
* the map keeps repeated keys, which are rejected (unless a job lets the last of
  them win).

The same map has the field values, so a payload is parsed once: strings as
themselves, numbers and booleans as text as written, JSON null as null and
nested objects or arrays as compact JSON text with their key order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_MAP = "map<string,string>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# A UTF-16 surrogate pair written as two \\u escapes.  The backslashes before it
# come in pairs, each a literal one; they are matched to be put back.
_SURROGATE_PAIR = (r"(?<!\\)((?:\\\\)*+)"
                   r"(\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})")
_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# Numbers that the parser would print differently: 1.50, 1e5, -0.
_ODD_NUMBER = r"-0|[0-9][.eE]"
# These, and characters outside the Basic Multilingual Plane, raw or as an escaped surrogate.
_ODD = _ODD_NUMBER + r"|[\x{10000}-\x{10FFFF}]|\\u[dD][89abAB]"
# Before every value that is a number, an object or an array.
_UNQUOTED = r":[ \t\n\r]*[-0-9{\[]"
# The next number outside of any string, after whatever stands before it.
_NUMBER = r'\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
# U+0001 marks numbers turned into strings ("\u0001n1.50"); its own occurrences become "\u0001s".
_MARK = r"(?<!\\)((?:\\\\)*+)\\u0001"


def _strict_map(value: Column) -> Column:
    return F.from_json(value, JSON_MAP, STRICT)


def _combine_surrogates(text: Column) -> Column:
    """Replace escaped surrogate pairs by the characters they encode.

    Spark writes nested JSON text through a generator that escapes characters
    outside the Basic Multilingual Plane (emoji and the like) as two ``\\u``
    escapes; decoding them keeps nested values byte-for-byte as written.
    """
    parts = F.split(text, _SURROGATE_PAIR, -1)
    before, escapes = (F.regexp_extract_all(text, F.lit(_SURROGATE_PAIR), F.lit(i)) for i in (1, 2))
    chars = F.transform(escapes, lambda e: F.from_json(
        F.concat(F.lit('["'), e, F.lit('"]')), "array<string>")[0])
    chars = F.zip_with(before, chars, lambda b, c: F.concat(b, c))
    return F.array_join(F.zip_with(parts, chars, lambda p, c: F.concat(p, F.coalesce(c, F.lit("")))), "")


def keep_numbers(value: Column) -> Column:
    """The payload with its numbers as marked strings, where parsing would change their text.

    ``as_written`` takes the marks off the parsed values again.
    """
    own = F.regexp_replace(value, _MARK, r"$1\\u0001s")
    return F.when(value.rlike(_ODD_NUMBER), F.regexp_replace(own, _NUMBER, r'$1"\\u0001n$2"')).otherwise(value)


def mark_strings(value: Column) -> Column:
    """The payload with U+0001 at the start of every string, names included.

    Parsed values then tell strings from nested objects and arrays, whose text starts with a bracket.
    """
    return F.regexp_replace(value, _STRING, r'"\\u0001$1"')


def marked_struct(fields: dict[str, T.DataType]) -> T.StructType:
    """A schema for ``mark_strings`` text."""
    return T.StructType([T.StructField(f"\x01{name}", kind) for name, kind in fields.items()])


def as_written(text: Column, kind: Column) -> Column:
    """A value parsed from ``keep_numbers`` text as the payload has it.

    Numbers lose their marks; nested objects and arrays also get back the
    characters that Spark escapes.  ``kind``, the value parsed from ``mark_strings`` text, is only looked up for
    texts that can need it.
    """
    nested = F.coalesce(kind.rlike(r"^[{\[]"), F.lit(False))
    inner = F.regexp_replace(text, r'"\\u0001n(-?[0-9][0-9.eE+\-]*+)"', "$1")
    inner = _combine_surrogates(F.regexp_replace(inner, _MARK + "s", r"$1\\u0001"))
    return (F.when(text.startswith("\x01n"), F.substring(text, 3, 1 << 30))
            .when(text.rlike(r"\\u0001[ns]|\\u[dD][89abAB]") & nested, inner)
            .otherwise(F.replace(text, F.lit("\x01s"), F.lit("\x01"))))


def bind(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` evaluated once, however often ``fn`` refers to it.

    Catalyst does not share a sub-expression used inside conditional branches,
    so a parsed struct referenced per field would be parsed per reference;
    passing it as the lambda variable of a one-element ``transform`` computes
    it once.
    """
    return F.transform(F.array(value), fn)[0]


def _object_map(value: Column, allow_duplicate_keys: bool = False) -> Column:
    """Top-level fields as Spark parses them; null unless ``value`` is exactly one strict JSON object."""
    objects = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<{JSON_MAP}>", STRICT)
    two = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2

    def only(found: Column) -> Column:
        keys = F.map_keys(found[0])
        one = F.size(found) == 1
        return F.when(one if allow_duplicate_keys else one & (F.size(F.array_distinct(keys)) == F.size(keys)), found[0])

    return F.when(value.rlike(r"^[ \t\n\r]*\{") & (~value.contains("]") | two), bind(objects, only))


def is_json_object(value: Column, allow_duplicate_keys: bool = False) -> Column:
    """True when ``value`` is exactly one strict JSON object; false otherwise (also for null)."""
    return _object_map(value, allow_duplicate_keys).isNotNull()


def json_fields(value: Column) -> Column:
    """Top-level fields of a JSON object payload as a string map.

    Null unless the payload is exactly one strict JSON object without repeated keys.
    """
    # Only numbers that would be printed differently, nested characters outside the Basic
    # Multilingual Plane (raw or as an escaped surrogate) and U+0001 need the pass per entry.
    # Most payloads have strings alone, which the first two tests tell cheaply.
    odd = (value.rlike(_UNQUOTED) | value.contains(r"\u0001")) & value.rlike(_ODD)
    fixed = bind(_strict_map(mark_strings(value)), lambda kinds: F.map_from_entries(F.transform(
        F.map_entries(_strict_map(keep_numbers(value))), lambda e: bind(
            F.replace(e["key"], F.lit("\x01s"), F.lit("\x01")),
            lambda key: F.struct(key.alias("key"), as_written(e["value"], F.try_element_at(kinds, F.concat(F.lit("\x01"), key))).alias("value"))))))
    return F.when(odd, F.when(is_json_object(value), fixed)).otherwise(_object_map(value))


def object_struct(value: Column, names, allow_duplicate_keys: bool = True) -> Column:
    """Named top-level fields as a struct of strings (last of repeated keys wins).

    Null unless the payload is one strict JSON object.  Field names match
    exactly (case-sensitive); values are text as in ``json_fields``.
    """
    schema = "struct<" + ",".join(f"`{n}`:string" for n in names) + ">"
    kinds = F.from_json(mark_strings(value), marked_struct({n: T.StringType() for n in names}), STRICT)
    fixed = bind(F.from_json(keep_numbers(value), schema, STRICT),
                 lambda parsed: F.struct(*[as_written(parsed[n], kinds[f"\x01{n}"]).alias(n) for n in names]))

    def last(fields: Column, name: str) -> Column:
        return F.try_element_at(F.filter(F.map_entries(fields), lambda e: e["key"] == F.lit(name)), F.lit(-1))["value"].alias(name)

    plain = bind(_object_map(value, allow_duplicate_keys), lambda fields: F.when(
        fields.isNotNull(), F.struct(*[last(fields, n) for n in names])))
    marked = value.contains(r"\u0001") | value.rlike(_UNQUOTED) & value.rlike(_ODD)
    return F.when(marked, F.when(is_json_object(value, allow_duplicate_keys), fixed)).otherwise(plain)


def object_has_key(value: Column, name: str) -> Column:
    """Whether a JSON object payload has a top-level ``name`` key (even with a null value)."""
    return F.map_contains_key(_strict_map(value), F.lit(name))


def object_keys(value: Column) -> Column:
    """Top-level keys in order of first appearance."""
    return F.array_distinct(F.json_object_keys(value))


def fields_json(fields: Column) -> Column:
    """Render a string map as a JSON object with keys in code point order (escaped, valid JSON)."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(fields))))


def drop_keys(fields: Column, keys: list[str] | tuple[str, ...]) -> Column:
    """Remove keys by exact, case-sensitive name; absent keys are ignored."""
    if not keys:
        return fields
    drop = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(fields, lambda k, v: ~F.array_contains(drop, k))


def strip_fields_json(value: Column, fields=("content",)) -> Column:
    """Strict redaction: parse, drop ``fields``, re-serialise with string values and sorted keys.

    Malformed payloads (not exactly one object, repeated keys) give null.
    """
    return fields_json(drop_keys(json_fields(value), list(fields)))


def object_field(fields: Column, name: str) -> Column:
    """One field's text from a ``json_fields`` map (null when absent or JSON null)."""
    return F.try_element_at(fields, F.lit(name))
