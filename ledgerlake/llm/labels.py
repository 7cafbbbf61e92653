"""Training rows and held-out rows for classifiers fitted on labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.workers import frugal


def held_out(doc_id: Column) -> Column:
    """Whether a document's label may only be used for testing: one in five, by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``per_class`` labelled documents of either class.

    The documents are those whose hashed ids come first, so the sample does not
    depend on partitioning.  Held-out rows, rows without a label and documents
    without text are left out.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1)).select(
        F.col("doc_id").alias("_labelled"), F.col(label).cast("int").alias("label"))
    order = [F.xxhash64("_labelled"), "_labelled", "label"]
    chosen = reduce(DataFrame.unionByName, [
        known.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)])
    # At most twice `per_class` rows of two numbers.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
    return found.where("text is not null").select("doc_id", "text", "label")


def fitted(rows: DataFrame, train: Callable[[pd.DataFrame], Any]) -> Any:
    """``train`` applied to all of a bounded sample in one task, which spares the driver its memory."""

    def ordered(parts: list[pd.DataFrame]) -> pd.DataFrame:
        whole = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *parts])
        return whole.sort_values(["doc_id", "text"], kind="stable").reset_index(drop=True)

    @frugal
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"model": [pickle.dumps(train(ordered(list(batches))))]})

    found = rows.repartition(1).mapInPandas(fit, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else train(ordered([]))
