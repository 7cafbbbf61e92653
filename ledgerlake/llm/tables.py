"""Ordered totals shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import stored


def running_total(df: DataFrame, group: str, bucket: Column, order: Sequence[str | Column],
                  amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the earlier rows of the same ``group``.

    ``bucket`` must rise with ``order``.  Only one (group, bucket) is ever
    sorted in one task; the totals of the buckets before it are added from a
    table with one row per bucket, so a group of any size stays spread out.
    """
    rows = df.withColumn("_bucket", bucket).withColumn("_amount", amount)
    earlier = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(F.col(group).alias("_g"), F.col("_bucket").alias("_b"))
              .agg(F.sum("_amount").alias("_s"))
              .select("_g", "_b", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_before")))
    inside = (Window.partitionBy(group, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
            .join(before, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b")))
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_g", "_b", "_before", "_inside", "_bucket", "_amount"))


def hash_bucket(order_hash: str, bits: int = 10) -> Column:
    """The top ``bits`` of an evenly spread 64-bit hash: buckets that rise with the hash."""
    return F.shiftright(order_hash, 64 - bits)


def numbered(rows: DataFrame, order: Sequence[Column], group: str | None = None) -> DataFrame:
    """Add each row's place, from 0, in a total ``order``, within its ``group`` if there is one.

    ``place`` is that number, ``group_rows`` the size of the group and ``group_at`` a
    number that rises with the group's value.  Rows are sorted in ranges over all
    tasks and stored; what is then added up has one row per range and group.
    """
    keyed = rows.withColumn("_group", F.col(group) if group else F.lit(0))
    placed = stored(keyed.sort("_group", *order).withColumn("_at", F.monotonically_increasing_id()), "in-order")
    # The upper bits of the number say which task sorted the row.
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    whole = Window.partitionBy("_g")
    spans = placed.groupBy(F.col("_group").alias("_g"), F.col("_range").alias("_r")).agg(
        F.count("*").alias("_n"), F.min("_at").alias("_first"))
    spans = spans.select(
        "_g", "_r", "_first", F.sum("_n").over(whole).alias("group_rows"), F.min("_first").over(whole).alias("group_at"),
        F.coalesce(F.sum("_n").over(whole.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    return (placed.join(spans, (F.col("_range") == F.col("_r")) & F.col("_group").eqNullSafe(F.col("_g")))
            .withColumn("place", F.col("_before") + F.col("_at") - F.col("_first"))
            .drop("_group", "_at", "_range", "_g", "_r", "_first", "_before"))
