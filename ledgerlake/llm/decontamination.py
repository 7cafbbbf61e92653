"""Find benchmark passages in training documents by spaced seeds.

A spaced seed hashes some words of a short window and ignores the others, by a
fixed mask, so a passage is still found if the ignored words were changed.  The
seeds of the benchmark items are joined with those of every position of every
document.  Each match fixes an alignment of document and item, along which the
words around it are compared, substitutions allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import LETTERS, blocks, mix, seeds
from ledgerlake.sources.tables import stored

#: 1 marks the words that a seed reads.  The last four find every item of up to 18 words
#: that has 13 equal words and three in four equal, wherever the others stand.
MASKS = ("110110010111", "111001101011", "1011110101011", "11111111",
         "1101000111", "1110000001011", "1100011011", "101100111")
#: Equal words that make an overlap.  Shorter items need three in four of theirs.
OVERLAP = 13


def least_equal(n: int) -> int:
    """How many words must be equal for an overlap with an item of ``n`` words."""
    return OVERLAP if n >= OVERLAP else n - n // 4


@cache
def masks(n: int) -> tuple[str, ...]:
    """The masks for an item of ``n`` words.

    A short item is cut into three parts more than words may be changed.  Whichever
    words those are, some mask reads none of the parts that they stand in.
    """
    if n >= OVERLAP:
        return MASKS
    changed = n - least_equal(n)
    parts = np.array_split(np.arange(n), min(n, changed + 3))
    found = set()
    for ignored in combinations(parts, changed):
        out = {int(i) for part in ignored for i in part}
        found.add("".join("01"[i not in out] for i in range(n)).strip("0"))
    return tuple(sorted(found))


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The seed at every position at which the mask fits into ``words``."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for at, factor in enumerate(seeds(len(mask), salt=23) | np.uint64(1)):
        if mask[at] == "1":
            total += words[at:at + n] * factor
    return mix(total ^ np.uint64(int(mask, 2)))


class SeedIndex:
    """The seeds of some benchmark items, sorted for lookup, with the items' words."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.words = [w for _, w in items]
        found: dict[str, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for n, words in enumerate(self.words):
            for mask in masks(len(words)):
                s = _seeds(words, mask)
                found.setdefault(mask, []).append((s, np.full(len(s), n), np.arange(len(s))))
        self.tables = {}
        for mask, parts in found.items():
            s, item, at = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(s, kind="stable")
            # Tells for most seeds of a document that no item has them.
            bits = (32 * len(s)).bit_length()
            present = np.zeros(1 << bits, bool)
            present[s >> np.uint64(64 - bits)] = True
            self.tables[mask] = s[order], item[order], at[order], present

    def alignments(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct rows ``text, item, shift``: item word ``i`` faces word ``shift + i`` of the block."""
        out = [np.zeros((0, 3), np.int64)]
        for mask, (keys, item, at, present) in self.tables.items():
            s = _seeds(words, mask)
            here = np.flatnonzero(present[s >> np.uint64(65 - len(present).bit_length())])
            low, high = np.searchsorted(keys, s[here], "left"), np.searchsorted(keys, s[here], "right")
            here, low, n = here[high > low], low[high > low], (high - low)[high > low]
            text = np.searchsorted(first, here, "right") - 1
            inside = here + len(mask) <= first[text + 1]
            here, low, n, text = here[inside], low[inside], n[inside], text[inside]
            each = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            out.append(np.stack([np.repeat(text, n), item[each], np.repeat(here, n) - at[each]], axis=1))
        return np.unique(np.concatenate(out), axis=0)


def overlap(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """``(first, length, equal)`` of the stretch of the alignment that agrees best.

    Equal words count 1 and substituted ones -3, so at least three in four words
    of the stretch are equal.  If it has too few equal words for an overlap, the
    stretch with the most equal words counts, of all those with three in four equal.
    """
    a, b = max(0, shift), min(len(document), shift + len(item))
    same = document[a:b] == item[a - shift:b - shift]
    least = least_equal(len(item))
    if np.count_nonzero(same) < least:
        return a, 0, 0
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -3))])
    lowest = np.minimum.accumulate(total)
    end = int((total - lowest).argmax())
    start = int(total[:end + 1].argmin())
    if np.count_nonzero(same[start:end]) < least:
        equal = np.concatenate([[0], np.cumsum(same)])
        starts = np.searchsorted(-lowest, -total)
        end = int((equal - equal[starts]).argmax())
        within = np.flatnonzero(same[starts[end]:end]) + starts[end]
        start, end = int(within[0]), int(within[-1]) + 1
    return a + start, end - start, int(np.count_nonzero(same[start:end]))


def _hashed(benchmark: DataFrame) -> DataFrame:
    """``item_id, words``: every item as the hashes of its words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in blocks(batch, lower=True):
                words, first = block.tokens(LETTERS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id")[rows], pa.ListArray.from_arrays(
                        pa.array(first.astype(np.int32)), pa.array(words.view(np.int64)))], ["item_id", "words"])

    return benchmark.where("item_id is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(read, "item_id long, words array<long>")


def _index_blocks(benchmark: DataFrame, words: int) -> Iterator[SeedIndex]:
    """The items in blocks of at most ``words`` words; a longer item forms a block of its own."""
    held, size = [], 0
    for row in _hashed(benchmark).where(F.size("words") > 0).toLocalIterator():
        hashes = np.array(row["words"], np.int64).view(np.uint64)
        if held and size + len(hashes) > words:
            yield SeedIndex(held)
            held, size = [], 0
        held.append((row["item_id"], hashes))
        size += len(hashes)
    if held:
        yield SeedIndex(held)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, block_words: int = 500_000) -> DataFrame:
    """Every document and benchmark item that share a passage.

    Returns ``doc_id, item_id, first_word, n_words, n_equal``, the longest
    overlap of each pair.  An overlap has at least ``OVERLAP`` equal words, or three
    in four of a shorter item's, and at least three in four words equal.  Words
    are runs of letters and digits, letter case aside.  Null and empty texts and
    items share nothing, and repeated rows give one result.  Other columns are ignored.

    The items travel to the documents in blocks of ``block_words`` words, so a
    task's memory has a bound whatever the benchmark's size; every block is
    compared with all documents, which are never shuffled.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, first_word long, n_words long, n_equal long"
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = spark.createDataFrame([], schema)
    for index in _index_blocks(benchmark, block_words):
        held = spark.sparkContext.broadcast(index)

        def scan(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            items = held.value
            for batch in batches:
                ids = batch.column("doc_id")
                out = []
                for rows, block in blocks(batch, lower=True):
                    words, first = block.tokens(LETTERS)
                    for text, item, shift in items.alignments(words, first).tolist():
                        start, length, equal = overlap(words[first[text]:first[text + 1]], items.words[item],
                                                       shift - int(first[text]))
                        if equal >= least_equal(len(items.words[item])):
                            out.append((ids[rows.start + text].as_py(), int(items.ids[item]), start, length, equal))
                columns = list(zip(*out)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        found = found.unionByName(texts.mapInArrow(scan, schema))
    best = F.max(F.struct("n_equal", (-F.col("first_word")).alias("before"), "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.n_equal")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, proof: int = 5) -> DataFrame:
    """``docs`` without the documents that share a passage with the benchmark.

    Overlaps of fewer than ``proof`` equal words happen by chance and drop nothing.

    Null and empty texts, and rows without a ``doc_id``, stay.  Rows that share a
    ``doc_id`` are one document, which goes as a whole.
    """
    leaks = stored(find_overlaps(docs, benchmark).where(F.col("n_equal") >= proof).select(F.col("doc_id").alias("_leak")).distinct(), "benchmark-leaks")
    return docs.join(leaks, docs["doc_id"] == leaks["_leak"], "left_anti")
