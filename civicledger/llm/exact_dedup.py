"""Exact duplicates: equal texts once white space is ignored.

Texts are grouped by a 128-bit content hash together with the text itself, so
Spark compares the bytes inside every hash group and texts that merely share a
hash stay apart.  The grouping is a counted aggregation: copies collapse
before the shuffle, and a text that makes up a third of the corpus costs one
row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document with the document that stays for its text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Of equal
    texts the longest original stays, then the smallest ``doc_id`` (a null id
    comes last).  A null text counts as empty, and empty texts are equal.
    Repeated rows of the document that stays are all marked as kept.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    plain = without_white_space(F.col("text"))
    length = F.length(F.coalesce("text", F.lit("")))
    rows = docs.select(
        "doc_id",
        length.alias("length"),
        content_hash(plain).alias("content_hash"),
        F.sha2(plain, 256).alias("text_sha256"),
    )
    groups = (
        docs.select("doc_id", length.alias("length"), plain.alias("plain"))
        .groupBy(content_hash(F.col("plain")).alias("content_hash"), "plain")
        .agg(
            F.count("*").alias("group_size"),
            F.min(F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "length")).alias("keep"),
        )
        .select(
            "content_hash",
            F.sha2("plain", 256).alias("text_sha256"),
            "group_size",
            F.col("keep.doc_id").alias("keep_id"),
            F.col("keep.length").alias("keep_length"),
        )
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("keep_length"))
    return rows.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; repeated rows of one document stay once."""
    kept = (
        exact_duplicates(docs)
        .filter("kept")
        .select(F.col("doc_id").alias("__kept_id"), F.col("text_sha256").alias("__kept_text"))
        .distinct()
    )
    text_key = F.sha2(without_white_space(F.col("text")), 256)
    return (
        docs.withColumn("__text_key", text_key)
        .join(kept, F.col("doc_id").eqNullSafe(F.col("__kept_id")) & (F.col("__text_key") == F.col("__kept_text")), "left_semi")
        .dropDuplicates(["doc_id", "__text_key"])
        .drop("__text_key")
    )
