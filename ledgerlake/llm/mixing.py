"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equally many words.  Slot ``i`` looks up the
point ``i`` times the golden ratio, modulo one, in the cumulative target
shares: these points fill the unit interval evenly, so every stretch of the
schedule holds each source close to its share.  A source's slots are ranked, and
rank ``r`` takes the ``r``-th block of words of that source's shuffled
documents, starting over when they run out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import hash_bucket, running_total
from ledgerlake.sources.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (5 ** 0.5 - 1) / 2


def water_fill(sizes: Sequence[int], weights: Sequence[float], total: float, limit: float) -> np.ndarray:
    """Share ``total`` by weight, holding every share to ``limit`` times its size.

    What a held source cannot take goes to the others by weight, until none is
    above its limit.  If all are held, the rest of ``total`` stays unused.
    """
    caps, weights = limit * np.asarray(sizes, float), np.asarray(weights, float)
    target, held = np.zeros(len(caps)), np.zeros(len(caps), bool)
    while not held.all():
        free = max(0.0, total - caps[held].sum())
        target = np.where(held, caps, free * weights / weights[~held].sum())
        above = ~held & (target > caps)
        if not above.any():
            break
        held |= above
        target = np.where(held, caps, target)
    return target


def source_targets(sized: DataFrame, weights: Sequence[float], limit: float) -> pd.DataFrame:
    """``source, size, target`` per source, by code point, null last; weights repeat in that order.

    One row per source reaches the driver, never a row per document.
    """
    sums = {r["source"]: r["words"] for r in
            sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(s for s in sums if s is not None) + [None] * (None in sums)
    sizes = [int(sums[s]) for s in names]
    given = [weights[i % len(weights)] for i in range(len(names))]
    return pd.DataFrame({"source": pd.Series(names, dtype=object), "source_size": np.array(sizes, np.int64),
                         "target": water_fill(sizes, given, float(sum(sizes)), limit)})


def _schedule(spark, targets: pd.DataFrame, slot_words: int) -> DataFrame:
    """``slot, source_no, rank``: the schedule, in which every source reaches its target."""
    slots = -(-int(round(targets["target"].sum())) // slot_words)
    ends = np.cumsum(targets["target"].to_numpy())
    ends = ends / max(ends[-1], 1.0) if len(ends) else ends
    needed = spark.createDataFrame(
        [(i, -(-int(round(t)) // slot_words)) for i, t in enumerate(targets["target"])],
        "source_no int, needed long")

    @F.pandas_udf("int")
    def source_at(slot: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in slot:
            points = np.modf((s.to_numpy() + 0.5) * GOLDEN)[0]
            yield pd.Series(np.minimum(np.searchsorted(ends, points, "right"), len(ends) - 1).astype(np.int32))

    drawn = spark.range(slots).select(F.col("id").alias("slot"), source_at("id").alias("source_no"))
    ranked = running_total(drawn, "source_no", F.shiftright("slot", 16), ["slot"], F.lit(1), "rank")
    counts = drawn.groupBy("source_no").agg(F.count("*").alias("drawn"))
    # Rounding leaves a source a few slots short at most; they close the schedule.
    short = (needed.join(counts, "source_no", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
             .where("needed > drawn")
             .select("source_no", F.explode(F.sequence("drawn", F.col("needed") - 1)).alias("rank"), "drawn")
             .select((F.lit(slots) + (F.col("rank") - F.col("drawn")) * len(ends) + F.col("source_no")).alias("slot"),
                     "source_no", "rank"))
    return (ranked.join(needed, "source_no").where(F.col("rank") < F.col("needed"))
            .select("slot", "source_no", "rank").unionByName(short))


class Mix:
    """A mix of ``docs``: ``documents`` with their place in the shuffled sources, and ``pieces``.

    ``pieces`` is the schedule itself, one row per slot and document that fills
    part of it: ``slot, source_no, start, first_word, words``, where
    ``(source_no, start)`` names the document and ``first_word`` counts from 0
    within it.
    """

    def __init__(self, documents: DataFrame, pieces: DataFrame):
        self.documents = documents
        self.pieces = pieces


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), limit: float = 3,
                slot_words: int = 256, seed: int = 0) -> Mix:
    """Plan a mix as large as ``docs`` in which sources hold their weights.

    Needs ``doc_id, text, source``; other columns are ignored.  Sizes are word
    counts, and a null or empty text has none and is never taken.  A null source
    is a source.  Repeated rows count each time.  ``limit`` is the most often
    that a source, and so any document, may be repeated.  The same rows give
    the same mix however they are partitioned.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_order")), "mix-sizes")
    targets = source_targets(sized, weights, limit)
    named = spark.createDataFrame(
        [(i, r.source, int(r.source_size), float(r.target)) for i, r in enumerate(targets.itertuples())],
        "source_no int, _source string, source_size long, target double")
    numbered = (sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    laid = stored(running_total(numbered, "source_no", hash_bucket("_order"), ["_order", "doc_id", "size"],
                                F.col("size"), "start").drop("_order"), "mix-order")
    # Each document's places on its source's repeated line of words, cut at the slots' ends.
    goal = F.round("target").cast("long")
    passes = F.sequence(F.lit(0).cast("long"), F.floor((goal - 1 - F.col("start")) / F.col("source_size")))
    placed = (laid.where((F.col("size") > 0) & (F.col("start") < goal))
              .withColumn("goal", goal).withColumn("pass", F.explode(passes))
              .withColumn("begin", F.col("pass") * F.col("source_size") + F.col("start"))
              .withColumn("end", F.least(F.col("begin") + F.col("size"), "goal")))
    ranks = F.sequence(F.floor(F.col("begin") / slot_words), F.floor((F.col("end") - 1) / slot_words))
    blocks = placed.withColumn("rank", F.explode(ranks)).select(
        "source_no", "rank", "start",
        (F.greatest("begin", F.col("rank") * slot_words) - F.col("begin")).alias("first_word"),
        (F.least("end", (F.col("rank") + 1) * slot_words)
         - F.greatest("begin", F.col("rank") * slot_words)).alias("words"))
    return Mix(laid, _schedule(spark, targets, slot_words).join(blocks, ["source_no", "rank"])
               .select("slot", "source_no", "start", "first_word", "words"))


def taken_words(mix: Mix) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many of each document's words the mix takes."""
    taken = mix.pieces.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    found = (mix.documents.source_no == taken.source_no) & (mix.documents.start == taken.start)
    return mix.documents.join(taken, found & (mix.documents["size"] > 0), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, whole, with the columns of ``docs``.

    A document appears once for each pass of its source in which the mix takes
    at least half of it; those that the mix leaves out do not appear, nor do null
    and empty texts.  Rows that share a ``doc_id`` are repeated equally often.
    """
    mix = mix_sources(docs, **options)
    copies = (taken_words(mix).select("doc_id", F.round(F.try_divide("taken", "size")).cast("int").alias("n"))
              .where("n > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("n").alias("n")))
    # Columns of any name stay apart from those added here.
    rows = docs.select(F.col("doc_id").alias("key"), F.struct("*").alias("document"))
    return (rows.join(stored(copies, "mix-copies"), F.col("key").eqNullSafe(F.col("taken_id")))
            .select("document", F.explode(F.sequence(F.lit(1), "n"))).select("document.*"))
