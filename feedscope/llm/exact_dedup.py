"""Exact deduplication of documents by content.

Texts are equal when they are identical after lower-casing A-Z.  Rows are
grouped by a 128-bit content hash together with the normalised bytes, so two
texts that only share the hash never count as copies.  Copies fold before the
shuffle: a text with very many copies crosses it once per input task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.common import documents_at, free_name, lower_ascii, text_of




def exact_groups(docs: DataFrame, keep: str = "smallest", content_hash=F.md5) -> DataFrame:
    """One row per document: the id its group keeps, the group's size, and whether this row stays.

    ``keep`` says which id of a group stays, ``smallest`` or ``largest``.
    NULL texts are empty and equal to each other.  A NULL id stays only where
    its whole group has none.  Rows that repeat an id within a group all carry
    ``kept`` for that id.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    pick = F.min if keep == "smallest" else F.max
    text = lower_ascii(text_of(docs))
    rows = docs.select("doc_id", content_hash(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
    groups = (
        docs.select("doc_id", content_hash(text).alias("hash"), text.alias("body"))
        .groupBy("hash", "body")
        .agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # Single texts find no group; adaptive execution splits the rows of a very large group.
    joined = rows.join(groups, ["hash", "text_sha256"], "left")
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        size.alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` without the rows whose text another row keeps; columns unchanged.

    A row that repeats the kept id and text is a copy of it, so one of them
    stays.  NULL texts are empty; an empty table stays empty.
    """
    extra = exact_groups(docs, keep).where(~F.col("kept")).select(F.col("doc_id").alias("_id"), "text_sha256")
    digest = F.sha2(lower_ascii(text_of(docs)), 256)
    sha = free_name(docs, "sha")
    left = docs.withColumn(sha, digest)
    gone = (left["doc_id"].eqNullSafe(extra["_id"])) & (left[sha] == extra["text_sha256"])
    return left.join(extra, gone, "left_anti").dropDuplicates(["doc_id", sha]).drop(sha)


def run_exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents; the largest id of each stays."""
    return exact_groups(documents_at(spark, data_dir), keep="largest")
