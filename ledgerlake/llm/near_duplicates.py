"""Near-duplicate documents: MinHash signatures, an inverted join, exact confirmation.

1. Documents with equal shingle sets form one class, so copies cost nothing
   beyond this point.
2. Every class has a signature of ``COORDINATES`` minima.  Its id is posted under
   each coordinate-value pair.  Two sets with a Jaccard similarity of 0.8 agree on
   about 26 of 32 coordinates; pairs that agree on fewer than ``MATCHES`` are not
   candidates.
3. Values that occur once can't match, so a class keeps ``s`` shared values, and
   with fewer than ``MATCHES`` it is out.  Otherwise any partner shares one of its
   ``s - MATCHES + 1`` rarest values (a prefix filter), and only those are joined.
   Frequent values, such as those of a common passage, are thus skipped unless
   most of the text consists of them.
4. Inside a posting list, a sketch of one bit per hash function rules out pairs
   that are far from similar before they leave the join.  First every member of a
   list is compared with a few hubs, which settles most of a large group of copies
   in a number of comparisons that grows with the group.  Then members that are still
   in different components are compared with each other.  No pair inside a
   component needs a comparison, so groups are never expanded into all their
   pairs, and no link between components is lost.
5. What remains is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import blocks, mix, seeds, shingles
from ledgerlake.llm.workers import frugal
from ledgerlake.operators.similarity import connected_components
from ledgerlake.sources.tables import stored

COORDINATES = 32
#: At a similarity of 0.8 a pair agrees on fewer with a chance of 1 in 30,000.
MATCHES = 16
#: Members of a posting list that all others are compared with first.
HUBS = 8
SKETCH_BITS = 1024
#: Sets of similarity s agree on a share of (1 + s) / 2 of the bits.  At 0.8 that is
#: 922 of 1,024, and fewer than this with a chance of 1 in 30,000.
SKETCH_MATCHES = 882


def _sets(batch: pa.RecordBatch, k: int) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """The distinct shingle hashes of each text, sorted, by runs of rows."""
    for rows, block in blocks(batch):
        runs, bounds = shingles(*block.tokens(), k)
        yield rows, [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def sketches(docs: DataFrame, k: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, minima``: a 128-bit name and a signature of each text's shingle set."""
    factors = seeds(COORDINATES, salt=17) | np.uint64(1)
    salt = seeds(1, salt=19)[0]

    @frugal
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in _sets(batch, k):
                n = len(sets)
                sizes = np.array([len(s) for s in sets], np.int64)
                names = np.zeros((2, n), np.uint64)
                minima = np.zeros((n, COORDINATES), np.uint32)
                full = np.flatnonzero(sizes)
                if len(full):
                    every = np.concatenate([sets[i] for i in full])
                    at = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    names[0, full] = np.add.reduceat(every, at)
                    names[1, full] = np.add.reduceat(mix(every ^ salt), at)
                    for j, factor in enumerate(factors):
                        hashed = ((every * factor) >> np.uint64(32)).astype(np.uint32)
                        minima[full, j] = np.minimum.reduceat(hashed, at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(rows.start, n), pa.array(sizes), pa.array(names[0].view(np.int64)),
                     pa.array(names[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * COORDINATES),
                                              pa.array(minima.reshape(-1).view(np.int32)))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "minima"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, minima array<int>")


def _shingle_sets(docs: DataFrame, k: int) -> DataFrame:
    """``id, set_a, shingles, bits``: the full set of each text and a sketch of one bit for each of its minima."""
    factors = seeds(SKETCH_BITS, salt=31) | np.uint64(1)

    @frugal
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in _sets(batch, k):
                n = len(sets)
                every = np.concatenate(sets)
                ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
                full = np.flatnonzero(np.diff(ends))
                bits = np.zeros((n, SKETCH_BITS), np.uint8)
                if len(full):
                    for j, factor in enumerate(factors):
                        minima = np.minimum.reduceat(every * factor, ends[full])
                        bits[full, j] = mix(minima).astype(np.uint8) & 1
                names = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
                words = SKETCH_BITS // 64
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(rows.start, n), pa.array(names.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(every.view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * words),
                                              pa.array(np.packbits(bits, axis=1).reshape(-1).view(np.int64)))],
                    ["id", "set_a", "shingles", "bits"])

    return docs.select("doc_id", "text").mapInArrow(read, "id long, set_a long, shingles array<long>, bits array<long>")


def _alike(a: str, b: str) -> Column:
    """Whether two sketches agree on enough bits for their sets to be similar."""
    apart = [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_BITS // 64)]
    return reduce(Column.__add__, apart) <= SKETCH_BITS - SKETCH_MATCHES


def _candidates(classes: DataFrame) -> DataFrame:
    """``id, set_a, values, prefix, shared`` of the classes that may have a partner at all.

    ``shared`` adds up how many classes hold each of its values: in a group of
    near copies it is highest for the text that the others were copied from.
    """
    posts = classes.select("id", "set_a", F.posexplode("minima").alias("at", "value")).select(
        "id", "set_a", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value")).alias("value"))
    shared = posts.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    rarest = F.array_sort(F.collect_list(F.struct("n", "value")))
    return (posts.join(shared, "value").groupBy("id", "set_a").agg(rarest.alias("found"))
            .where(F.size("found") >= MATCHES)
            .select("id", "set_a", F.col("found.value").alias("values"),
                    F.slice("found.value", F.lit(1), F.size("found") - (MATCHES - 1)).alias("prefix"),
                    F.aggregate("found.n", F.lit(0).cast("long"), lambda a, n: a + n).alias("shared")))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose signatures agree often enough and whose full sets are similar."""
    a = sets.select(F.col("id").alias("src"), F.col("values").alias("values_a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("id").alias("dst"), F.col("values").alias("values_b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    return (pairs.join(a, "src").join(b, "dst")
            .where(F.size(F.array_intersect("values_a", "values_b")) >= MATCHES)
            .where(100 * both >= percent * either).select("src", "dst"))


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    Words are what white space separates, with A-Z lower-cased; a document's set
    holds its distinct runs of ``k`` words, or its whole text as one run if it is
    shorter.  Documents are linked if the intersection of their sets is at least
    ``percent`` of the union.  Returns one row per row of ``docs``:
    ``doc_id, n_shingles, component_id, kept``, where ``component_id`` is the
    smallest ``doc_id`` reachable over links and ``kept`` marks that document.

    Null, empty and blank texts have no shingles and no links.  Rows with a null
    ``doc_id`` have no links either, and are kept.  Rows that repeat a ``doc_id``
    are each judged by their own text.  Columns beside ``doc_id`` and ``text`` are
    not read.
    """
    rows = stored(sketches(docs, k), "near-duplicate-sketches")
    linked = rows.where("n_shingles > 0 and doc_id is not null")
    classes = stored(linked.groupBy("n_shingles", "set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.first("minima").alias("minima")), "near-duplicate-classes")
    found = stored(_candidates(classes), "near-duplicate-candidates")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    full = _shingle_sets(texts.join(found.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), k)
    sets = stored(full.join(found, ["id", "set_a"]), "near-duplicate-sets")

    posts = sets.select("id", "shared", "bits", "prefix", F.explode("prefix").alias("value"))
    hubs = (posts.groupBy("value", F.pmod(F.xxhash64("id"), F.lit(HUBS)).alias("part"))
            .agg(F.max_by(F.struct("id", "bits"), F.struct("shared", "id")).alias("hub"))
            .select(F.col("value").alias("value_a"), F.col("hub.id").alias("a"), F.col("hub.bits").alias("bits_a")))
    stars = (hubs.join(posts, (F.col("value_a") == F.col("value")) & (F.col("a") != F.col("id"))
                       & _alike("bits_a", "bits"))
             .select(F.least("a", "id").alias("src"), F.greatest("a", "id").alias("dst")).distinct())
    near = stored(_confirmed(stars, sets, percent), "near-duplicate-stars")
    labels = connected_components(sets.select("id").distinct(), near, [], "id")

    # Lists whose members are not all in one component: compare those outside its largest one with the rest.
    marked = stored(posts.join(labels, "id"), "near-duplicate-lists")
    largest = (marked.groupBy("value", "cluster").agg(F.count("*").alias("n"))
               .groupBy("value").agg(F.max_by("cluster", "n").alias("main"), F.count("*").alias("parts"))
               .where("parts > 1").drop("parts"))
    outside = (marked.join(largest, "value").where(F.col("cluster") != F.col("main"))
               .select(F.col("value").alias("value_a"), F.col("id").alias("a"), F.col("cluster").alias("cluster_a"),
                       F.col("bits").alias("bits_a"), F.col("prefix").alias("prefix_a")))
    # A pair may meet in several lists; the first that both name reports it.
    first = F.get(F.array_intersect("prefix_a", "prefix"), F.lit(0)) == F.col("value")
    apart = (outside.join(marked, (F.col("value_a") == F.col("value")) & (F.col("cluster_a") != F.col("cluster"))
                          & _alike("bits_a", "bits") & first)
             .select(F.least("a", "id").alias("src"), F.greatest("a", "id").alias("dst")).distinct())
    links = near.unionByName(_confirmed(apart, sets, percent))
    final = connected_components(sets.select("id").distinct(), links, [], "id")

    groups = classes.join(final, "id", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("cluster", "id").alias("component_id"))
    placed = linked.join(groups, ["n_shingles", "set_a", "set_b"]).select("doc_id", "n_shingles", "component_id")
    alone = rows.where("n_shingles = 0 or doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: that of the smallest ``doc_id``.

    Null, empty and blank texts, and rows without a ``doc_id``, have no duplicates and
    stay.  Rows that share a ``doc_id`` are one document: if any of them is a duplicate
    of a smaller ``doc_id``, all go, and otherwise all stay.
    """
    gone = stored(near_duplicates(docs, k, percent).where("not kept")
                  .select(F.col("doc_id").alias("_gone")).distinct(), "near-duplicates-dropped")
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
