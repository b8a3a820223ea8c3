"""Exact deduplication of documents by content hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwire.llm.common import SPACE, stored, table, text_or_empty


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Say for every document which of its copies stays.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty.  Rows are grouped by a 128-bit hash.  Within a group,
    the length and SHA-256 of the content tell apart texts whose 128-bit hashes
    collide.  Of equal texts, the one with the most characters stays, then the
    one with the smallest ``doc_id``.

    Only hashes are shuffled, never texts, and the choice is an aggregate that
    combines before the shuffle, so a text with very many copies costs no more
    than others.  Other columns of ``docs`` are ignored; an empty table gives an
    empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    content = F.regexp_replace(text_or_empty(), f"[{SPACE}]+", "")
    hashed = stored(
        docs.select("doc_id", content.alias("content"), F.char_length(text_or_empty()).alias("n_chars"))
        .select("doc_id", "n_chars", F.unhex(F.md5("content")).alias("hash"),
                F.octet_length("content").alias("n_bytes"), F.sha2("content", 256).alias("text_sha256")),
        "content-hashes")
    same = ["hash", "n_bytes", "text_sha256"]
    groups = (hashed.groupBy(*same)
              .agg(F.min(F.struct((-F.col("n_chars")).alias("longest"), "doc_id")).alias("first"),
                   F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(*same, F.col("first.doc_id").alias("keep_id"), "group_size"))
    return (hashed.join(groups, same, "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256"))


def exact_copies(spark: SparkSession, data: str) -> DataFrame:
    """Exact copies among all documents of a data folder."""
    return find_exact_copies(table(spark, data, "documents"))
