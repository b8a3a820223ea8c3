"""The original router's string-splitting view of payloads.

The router never parsed JSON: it deleted braces, split on commas, split each
piece on colons and trimmed quotes.  These expressions reproduce that exactly,
with built-in higher-order functions (no Python), so its output -- including
its leaks -- can be replayed and compared at scale:

1. delete every ``{`` and ``}``;
2. split at every ``,``;
3. split each piece at every ``:``, dropping trailing empty parts (as Java's
   ``String.split`` does), and keep only two-part pieces;
4. trim each part of characters up to U+0020, then delete every ``"``;
5. a later repeated key replaces an earlier one.

Repeated keys are resolved by sorting the pairs on (key, position descending)
and keeping the first of each key, which is O(n log n) per payload and also
leaves the map in key order for rendering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020, trimmed from both ends of keys and values.
_CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def _clean(part: Column) -> Column:
    return F.translate(F.btrim(part, F.lit(_CONTROL_AND_SPACE)), '"', "")


def lenient_entries(value: Column) -> Column:
    """Array of struct(key, value), sorted by key, one per key (last occurrence wins)."""
    pieces = F.split(F.translate(value, "{}", ""), ",", -1)
    # only pieces with a colon can split into two parts
    with_colon = F.filter(pieces, lambda p: F.instr(p, ":") > 0)
    parts = F.transform(with_colon, lambda p: F.split(F.rtrim(p, F.lit(":")), ":", -1))
    pairs = F.filter(parts, lambda a: F.size(a) == 2)
    tagged = F.transform(pairs, lambda a, i: F.struct(
        _clean(F.element_at(a, 1)).alias("key"),
        (-i).alias("neg_pos"),
        _clean(F.element_at(a, 2)).alias("value")))
    # bind the sorted array once (a one-element array's lambda variable), so the
    # neighbour lookup does not re-evaluate the whole chain per element
    firsts = F.transform(F.array(F.array_sort(tagged)), lambda ordered: F.filter(
        ordered, lambda e, i: F.when(i == 0, F.lit(True))
        .otherwise(F.element_at(ordered, i)["key"] != e["key"])))[0]
    return F.transform(firsts, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))


def extract_fields(value: Column) -> Column:
    """The router's field map of a payload; null for a null payload, empty when nothing pairs up."""
    return F.when(value.isNotNull(), F.map_from_entries(lenient_entries(value)))


def render_entries(entries: Column) -> Column:
    """Router-style text: '{' + '"k":"v"' pairs joined by ',' + '}', nothing escaped; null stays null."""
    body = F.array_join(F.transform(entries, lambda e: F.concat(
        F.lit('"'), e["key"], F.lit('":"'), e["value"], F.lit('"'))), ",")
    return F.concat(F.lit("{"), body, F.lit("}"))


def render_fields(fields: Column) -> Column:
    """Render a field map router-style with keys in code point order; null map gives null."""
    return render_entries(F.array_sort(F.map_entries(fields)))


def strip_fields_lenient(value: Column, fields=("content",)) -> Column:
    """The router's redaction: lenient field map minus ``fields``, rendered unescaped."""
    entries = lenient_entries(value)
    if fields:
        drop = F.array(*[F.lit(k) for k in fields])
        entries = F.filter(entries, lambda e: ~F.array_contains(drop, e["key"]))
    return render_entries(entries)
