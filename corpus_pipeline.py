"""From raw documents to a sharded training corpus, in five steps.

``STAGES`` lists the steps in order.  Each one takes the session, the documents
that the step before it kept, and the folder with the ``labels`` and
``benchmark`` tables.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from ledgerlake.llm.workers import release_driver_memory
from ledgerlake.session import bound_batches, ship_package
from ledgerlake.sources.tables import read_table, stored


def _prepare(spark: SparkSession) -> None:
    """Make the package known to executors, and keep memory small there and on the driver."""
    ship_package(spark)
    bound_batches(spark)
    release_driver_memory(spark)


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that the toxicity network rejects."""
    _prepare(spark)
    return toxicity.without_toxic(docs, read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    _prepare(spark)
    return near_duplicates.without_near_duplicates(docs, k=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    _prepare(spark)
    return decontamination.without_benchmark(docs, read_table(spark, base, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat and leave out documents until sources hold the weights 5, 2, 1."""
    _prepare(spark)
    return mixing.mixed_documents(docs, weights=(5, 2, 1), limit=3)


def assign_to_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add the shard, among 16, that each document belongs to."""
    return sharding.with_shard(docs, shards=16)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result written and read again."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus-{name}")
    return docs
