"""Caller-supplied value transformations, applied row by row without dropping rows."""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_values(df: DataFrame, fn: Callable[[Column], Column], column: str = "value") -> DataFrame:
    """Replace ``column`` with ``fn(column)``, keeping every other column and every row.

    ``fn`` builds a Column expression, so it runs in the JVM; use ``try_*``
    functions inside it so a failing value becomes null rather than failing
    the job.
    """
    return df.withColumn(column, fn(F.col(column)))


def map_values_python(df: DataFrame, fn: Callable[[str], str | None], column: str = "value") -> DataFrame:
    """Replace ``column`` with a plain Python ``fn`` applied per value, in Arrow batches.

    For transformations no built-in expression can state.  A value on which
    ``fn`` raises becomes null, so the row (and its key) stays.
    """
    def safe(v):
        if v is None:
            return None
        try:
            return fn(v)
        except Exception:
            return None

    @F.pandas_udf("string")
    def apply(values: pd.Series) -> pd.Series:
        return values.map(safe)

    return df.withColumn(column, apply(F.col(column)))
