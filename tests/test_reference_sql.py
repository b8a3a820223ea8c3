"""Every job with reference SQL returns exactly what DuckDB computes over the same tables."""

import pytest

from lampwire.plans import reference_sql
from tests.compare import assert_same

from lampwire.plans import bus, devices, edge, ops, streams

JOBS = {}
for module in (bus, devices, edge, ops, streams):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, reference_sql.QUERIES[name])


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    assert_same(JOBS[name](spark, odd), odd, reference_sql.QUERIES[name])
