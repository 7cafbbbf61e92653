"""Answer a request grid of topics, cities and periods with a status per cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import REPORT_TOPICS

GRID_SCHEMA = "topic string, city string, period string, status string, n_rows bigint"


def multi_topic_reports(periods: DataFrame, municipalities: DataFrame, topics: Sequence[str],
                        cities: Sequence[str] | None, wanted_periods: Sequence[str] | None) -> DataFrame:
    """Status of each (topic, city, period) cell of a request.

    ``periods`` holds ``topic, city, period`` of every clean row.  The grid is
    built from the city table with literal topic and period columns (the
    request is a handful of values), so no cross join is formed; row counts
    are a partial aggregate joined to it.
    """
    spark = periods.sparkSession
    if cities is None:
        city_df = municipalities.select("city").distinct()
    else:
        city_df = spark.createDataFrame([(c,) for c in dict.fromkeys(cities)], "city string")
    counts = periods.groupBy("topic", "city", "period").agg(F.count("*").alias("n_rows"))
    parts = []
    for topic in dict.fromkeys(topics):
        cells = city_df.withColumn("topic", F.lit(topic))
        if topic not in REPORT_TOPICS:
            parts.append(cells.select("topic", "city", F.lit(None).cast("string").alias("period"),
                                      F.lit("unknown_topic").alias("status"), F.lit(0).cast("long").alias("n_rows")))
            continue
        if wanted_periods is None:
            found = cells.join(counts, ["topic", "city"], "left")
            parts.append(found.select(
                "topic", "city", "period",
                F.when(F.col("n_rows").isNotNull(), F.lit("ok")).otherwise(F.lit("no_data")).alias("status"),
                F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"),
            ))
        else:
            asked = cells.withColumn("period", F.explode(F.array(*[F.lit(p) for p in dict.fromkeys(wanted_periods)])))
            found = asked.join(counts, ["topic", "city", "period"], "left")
            parts.append(found.select(
                "topic", "city", "period",
                F.when(F.col("n_rows").isNotNull(), F.lit("ok")).otherwise(F.lit("no_data")).alias("status"),
                F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"),
            ))
    if not parts:
        return spark.createDataFrame([], GRID_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
