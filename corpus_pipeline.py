"""Build a training corpus from raw documents: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwire.llm.common import stored, table
from lampwire.llm.exact_copies import find_exact_copies
from lampwire.llm.mixture import mix_sources
from lampwire.llm.near_copies import near_copies
from lampwire.llm.pieces import VOCABULARY, encode_documents
from lampwire.llm.quality import score_quality
from lampwire.operators.joins import broadcast_if_small


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; texts are only shuffled if these are very many."""
    return docs.join(broadcast_if_small(stored(dropped.select("doc_id"), "dropped")), "doc_id", "left_anti").select(docs.columns)


def _one_row_each(docs: DataFrame) -> DataFrame:
    """One row of each ``doc_id``, by which the stages decide: that with the longest text.

    Only rows whose id is repeated are shuffled.  Rows without an id stay as they are.
    """
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    row = F.struct(F.char_length("text").alias("_length"), F.struct(*docs.columns).alias("_row"))
    again = docs.join(broadcast_if_small(repeated), "doc_id", "left_semi").select(docs.columns)
    first = again.groupBy("doc_id").agg(F.max(row).alias("_first")).select("_first._row.*")
    return stored(_without(docs, repeated).unionByName(first), "one-row-each")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return _without(docs, score_quality(docs, table(spark, sf_dir, "labels")).where("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, and one row of each document."""
    docs = _one_row_each(docs)
    return _without(docs, find_exact_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by five-word sequences at 80 per cent."""
    docs = _one_row_each(docs)
    return _without(docs, near_copies(docs, words=5, percent=80).where("component_id != doc_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that each source has its share of the words."""
    docs = _one_row_each(docs)
    copies = stored(mix_sources(docs).where("copies > 0").select("doc_id", F.col("copies").alias("_copies")), "copies")
    return (docs.join(broadcast_if_small(copies), "doc_id")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document in the mix."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
