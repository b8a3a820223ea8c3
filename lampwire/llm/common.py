"""Helpers shared by the training-data operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampwire.operators.joins import broadcast_if_small
from lampwire.session import work_dir

#: ASCII white space, as a character class body for Java and Python patterns.
SPACE = r"\x20\x09-\x0D"


def table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then survive lost executors without repeating the work before
    this point.  The files lie under ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def joined_slices(values: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices of ``values``, which lie there one after another with these sizes, joined in another order; and their sizes."""
    own = sizes[order]
    moved = (np.cumsum(sizes) - sizes)[order] - (np.cumsum(own) - own)
    return values[np.repeat(moved, own) + np.arange(own.sum())], own


def one_row_each(df: DataFrame, key: str) -> DataFrame:
    """``df`` with one row, the largest, for each value of ``key``.  Only rows whose key is repeated are shuffled."""
    repeated = stored(df.groupBy(key).count().where("count > 1").select(key), "repeated")
    if repeated.isEmpty():
        return df
    repeated = broadcast_if_small(repeated)
    row = F.struct(*df.columns).alias("_row")
    largest = df.join(repeated, key, "left_semi").select(key, row).groupBy(key).agg(F.max("_row").alias("_row")).select("_row.*")
    return stored(df.join(repeated, key, "left_anti").select(df.columns).unionByName(largest), "one-row-each")


def numbered(df: DataFrame, group: str, key: str, name: str, rows: int,
             rows_per_piece: int = 50_000) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps within each ``group`` value.

    A group is cut into pieces by a hash of ``key``; each piece is numbered by
    itself and starts where the pieces before it end.  So no task has to order
    a whole group.  ``rows`` is the number of rows of ``df``, ``key`` is unique.
    """
    pieces = max(64, -(-rows // rows_per_piece))
    cut = df.withColumn("_piece", F.pmod(F.xxhash64(key), F.lit(pieces)))
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "_piece").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    place = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(key))
    return (cut.withColumn("_place", place).join(starts, [group, "_piece"])
            .withColumn(name, F.col("_start") + F.col("_place") - 1)
            .drop("_piece", "_place", "_start"))
