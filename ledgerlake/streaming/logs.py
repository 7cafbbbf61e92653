"""Idempotent micro-batch logs for Structured Streaming sinks.

A ``foreachBatch`` sink writes each micro-batch into its own folder
``{root}/batch_id={n}`` with overwrite, so a batch replayed after a restart
replaces its own output instead of duplicating it.  Readers resolve the log
by key: the row from the latest batch wins.  Together with the query's
checkpoint this gives exactly-once results without a transactional table
format.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import exists, folder_names


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table read as a file stream (new files in its folder arrive as micro-batches)."""
    schema = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The bracket glob names the table file itself while keeping its folder as the base path.
    return reader.parquet(f"{base.rstrip('/')}/{name}[.]parquet")


def write_batch(root: str, name: str, df: DataFrame, batch_id: int) -> None:
    """Write one output of one micro-batch; a replay replaces it."""
    df.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")


def batch_writer(root: str, build: Callable[[DataFrame, int], dict[str, DataFrame]]):
    """``foreachBatch`` function writing each named output of ``build`` under ``root/{name}``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        for name, df in build(batch, batch_id).items():
            write_batch(root, name, df, batch_id)
    return write


def read_log(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All batches of one output of a log; empty only if none was written yet."""
    full = f"{schema}, batch_id long"
    if not exists(spark, f"{root}/{name}"):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(f"{root}/{name}")


def latest_by_key(log: DataFrame, keys: Sequence[str], order: Sequence[str] = ("batch_id",)) -> DataFrame:
    """The row with the greatest ``order`` per key."""
    cols = [c for c in log.columns if c not in keys]
    best = log.groupBy(*keys).agg(F.max(F.struct(*[F.col(o) for o in order], *[F.col(c) for c in cols
                                                                               if c not in order])).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])


class CompactedLog:
    """A table that micro-batches add to and whose reading time doesn't grow with their number.

    ``fold`` drops the rows that no longer matter, such as all but the latest of a key.
    Every ``every`` batches a new generation begins: a folder that starts from the
    folded rows of the one before, its ``base``.  Readers open the newest generation
    with a finished base, so at most ``every`` batches besides it.  A replayed batch
    replaces its own rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame],
                 every: int = 20):
        self.spark, self.path, self.fold, self.every = spark, path, fold, every
        self.schema = f"{schema}, batch_id long"

    def _ready(self, generation: int) -> bool:
        return generation == 0 or exists(self.spark, f"{self.path}/{generation:08d}/base/_SUCCESS")

    def _rows(self, generation: int) -> DataFrame:
        folder = f"{self.path}/{generation:08d}"
        if not exists(self.spark, folder):
            return self.spark.createDataFrame([], self.schema)
        return self.fold(self.spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(folder))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of one micro-batch."""
        generation = batch_id // self.every
        if not self._ready(generation):
            self._rows(generation - 1).write.mode("overwrite").parquet(f"{self.path}/{generation:08d}/base")
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{self.path}/{generation:08d}/batch-{batch_id}")

    def read(self) -> DataFrame:
        """The folded rows of all batches."""
        ready = (int(g) for g in reversed(folder_names(self.spark, self.path)) if self._ready(int(g)))
        return self._rows(next(ready, 0))


def run_available(query_builder, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
