"""Assign rows to shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone, so no ring or
lookup table exists.  The key draws a chain of rising shard numbers, the same
for any shard count; its shard is the last one below the count.  Adding a shard
therefore moves rows only into the new shard, one in ``shards + 1`` of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import hash_bucket, running_total


def jump_shard(key: Column, shards: int) -> Column:
    """Shard ``0 .. shards - 1`` of a key of any type; null keys share one."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def step(state: Column, i: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, i), 33) + 1) / F.lit(float(1 << 31))
        leap = F.floor((state["next"] + 1) / draw).cast("long")
        open_ = state["next"] < shards
        return F.struct(F.when(open_, state["next"]).otherwise(state["shard"]).alias("shard"),
                        F.when(open_, leap).otherwise(state["next"]).alias("next"))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # The chain rises by one at least, so it passes the last shard within `shards` steps.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda s: s["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's shard, and its place among the rows of that shard.

    Returns ``key, size, text_crc32, law, shard, slot, grown_shard``, one row
    per input row.  ``size`` is the text's UTF-8 length plus one;
    ``grown_shard`` is the shard with one shard more.  ``slot`` numbers a
    shard's rows from 0 without gaps, in the order of the hashed key.  A null
    text counts as empty, rows with a null key share one shard, and repeated
    rows each take a slot.  Other columns are ignored.  Texts are reduced to
    numbers where they are read, so only those are shuffled.
    """
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
        F.xxhash64(F.lit("slot"), F.col(key)).alias("_order"),
    )
    placed = running_total(rows, "shard", hash_bucket("_order"), ["_order", key, "text_crc32"], F.lit(1), "slot")
    return placed.select(key, "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), "grown_shard")


def with_shard(docs: DataFrame, shards: int = 16, key: str = "doc_id") -> DataFrame:
    """``docs`` with a column ``shard``, which replaces one of that name; nothing is shuffled.

    The shard depends on the key and the number of shards alone, so repeated keys
    share a shard, and so do null keys.  Texts are not looked at.
    """
    return docs.withColumn("shard", jump_shard(F.col(key), shards))
