"""Stable assignment of documents to shards by jump consistent hashing.

The shard depends on the document's key and the number of shards alone, with
no table of ring positions.  When a shard is appended, the only rows that move
are those that go into it, 1/(n+1) of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.common import documents_at, numbered, stored, text_of

LOW = 0xFFFFFFFF
#: Multiplier of the published generator, as high and low 32 bits.
MULTIPLIER_HIGH, MULTIPLIER_LOW = divmod(2862933555777941757, 1 << 32)


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """state * multiplier + 1 modulo 2**64, on 32-bit halves so that no product overflows."""
    first = low.bitwiseAND(0xFFFF) * MULTIPLIER_LOW + 1
    second = F.shiftright(low, 16) * MULTIPLIER_LOW
    total = first + second.bitwiseAND(0xFFFF) * 65536
    carry = F.shiftright(total, 32) + F.shiftright(second, 16)
    cross = high * (MULTIPLIER_LOW & 0xFFFF) + (high * (MULTIPLIER_LOW >> 16)).bitwiseAND(0xFFFF) * 65536
    return (cross + low * MULTIPLIER_HIGH + carry).bitwiseAND(LOW), total.bitwiseAND(LOW)


def jump_hash(key: Column, shards: int) -> Column:
    """Shard of a bigint ``key`` among ``shards`` (0-based); NULL keys count as 0."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.coalesce(key.cast("long"), F.lit(0).cast("long"))
    start = F.struct(
        F.shiftrightunsigned(key, 32).alias("high"),
        key.bitwiseAND(LOW).alias("low"),
        F.lit(0).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("jump"),
    )

    def step(state: Column, _: Column) -> Column:
        high, low = _next_state(state["high"], state["low"])
        ahead = F.floor((state["jump"] + 1) * (F.lit(float(1 << 31)) / (F.shiftright(high, 1) + 1)))
        moved = F.struct(high.alias("high"), low.alias("low"), state["jump"].alias("shard"), ahead.alias("jump"))
        return F.when(state["jump"] < shards, moved).otherwise(state)

    # Every jump goes at least one shard ahead, so ``shards`` steps always suffice.
    steps = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, start, step, lambda state: state["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document with its shard, its slot there, and its shard once one more is added.

    ``size`` is the UTF-8 length of the text plus 1 (a separator).  NULL texts
    are empty; a NULL id goes where id 0 goes; repeated ids share a shard and
    get slots of their own; an empty table gives an empty result.  Columns
    other than doc_id and text are ignored.
    """
    text = text_of(docs)
    placed = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.lit("key").alias("law"),
            jump_hash(docs["doc_id"], shards).alias("shard"),
            jump_hash(docs["doc_id"], shards + 1).alias("grown_shard"),
            F.spark_partition_id().alias("part"),
        )
    )
    slots = numbered(placed, "shard", "part", "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards."""
    return shard_documents(documents_at(spark, data_dir), 8)
