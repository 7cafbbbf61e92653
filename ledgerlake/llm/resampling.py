"""Importance resampling: draw the documents that resemble a target collection.

Features are runs of one to three words, hashed into buckets.  A bucket's gain is the
logarithm of how much likelier it is in the target than in the corpus, and a
document's weight is the sum of gains over its features.  With Gumbel noise added, the
highest scores are a draw without replacement in proportion to the weights.

Texts are worked on in blocks of about a megabyte.  A block's features are spans of
one byte array.  An open-addressed NumPy table keyed by their xxHash64 gives every
distinct one a slot, after its bytes have been compared, and its bucket is found once for
each slot.  Every document's buckets are stored, two bytes for each occurrence, so
texts are read once, and counting and weighing only look numbers up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.tables import numbered
from ledgerlake.llm.text import LETTERS, SPACE, Block, blocks
from ledgerlake.sources.tables import stored

RUN = 3
#: The odd multipliers that define xxHash64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
#: Spans below this many bytes are hashed and compared as whole arrays.
SHORT = 32
#: Checksums of zero bytes, and what one byte followed by ``k`` others adds to a checksum.
ZEROS = np.array([crc32(bytes(n)) for n in range(SHORT)], np.uint32)
ADDED = np.array([[crc32(bytes([b]) + bytes(k)) for b in range(256)] for k in range(SHORT - 1)],
                 np.uint32) ^ ZEROS[1:, None]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Spans:
    """Byte spans of one array, their xxHash64 values, and comparison of their bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.raw, self.starts, self.ends = data.tobytes(), starts, ends
        self.size = ends - starts
        self.long = self.size >= SHORT
        words = np.ndarray(len(data) + 1, "<u8", self.raw + bytes(SHORT), strides=(1,))
        # Up to four words of eight bytes hold a short span; bytes after its end are zero.
        self.words = []
        for at in range(0, SHORT, 8):
            rest = np.clip(self.size - at, 0, 8)
            word = words[np.minimum(starts + at, len(data))]
            drop = (8 * (8 - rest)).astype(np.uint64)
            self.words.append(np.where(rest > 0, (word << (drop & np.uint64(63))) >> (drop & np.uint64(63)), np.uint64(0)))
        self.keys = self._hashes()

    def bytes_of(self, which: np.ndarray) -> list[bytes]:
        return [self.raw[a:b] for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist())]

    def _hashes(self) -> np.ndarray:
        size, out = self.size, P5 + self.size.astype(np.uint64)
        for i, word in enumerate(self.words):
            full = np.flatnonzero((size >= 8 * i + 8) & ~self.long)
            mixed = out[full] ^ (_turn(word[full] * P2, 31) * P1)
            out[full] = _turn(mixed, 27) * P1 + P4
        last = np.choose(np.minimum(size // 8, 3), self.words)
        rest = size % 8
        half = np.flatnonzero((rest >= 4) & ~self.long)
        out[half] = _turn(out[half] ^ ((last[half] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
        last[half] >>= np.uint64(32)
        rest = rest % 4
        for i in range(3):
            one = np.flatnonzero((rest > i) & ~self.long)
            byte = (last[one] >> np.uint64(8 * i)) & np.uint64(255)
            out[one] = _turn(out[one] ^ (byte * P5), 11) * P1
        out = (out ^ (out >> np.uint64(33))) * P2
        out = (out ^ (out >> np.uint64(29))) * P3
        out ^= out >> np.uint64(32)
        rare = np.flatnonzero(self.long)
        out[rare] = np.array([xxh64_intdigest(b) for b in self.bytes_of(rare)], np.uint64)
        return out

    def checksums(self, which: np.ndarray) -> np.ndarray:
        """CRC-32 of some spans."""
        which = which[np.argsort(-self.size[which], kind="stable")]
        rare = int(np.count_nonzero(self.long[which]))
        short = which[rare:]
        size, start, out = self.size[short], self.starts[short], ZEROS[self.size[short]]
        data = np.frombuffer(self.raw, np.uint8)
        for i in range(int(size[0]) if len(size) else 0):
            # Longer spans come first, so those with a byte here are at the front.
            n = int(np.searchsorted(-size, -i))
            out[:n] ^= ADDED[size[:n] - 1 - i, data[start[:n] + i]]
        every = np.zeros(len(self.size), np.uint32)
        every[short] = out
        every[which[:rare]] = [crc32(b) for b in self.bytes_of(which[:rare])]
        return every

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether spans ``a`` and ``b`` hold the same bytes, pair by pair."""
        equal = self.size[a] == self.size[b]
        for word in self.words:
            equal &= word[a] == word[b]
        rare = np.flatnonzero(equal & self.long[a])
        equal[rare] = [x == y for x, y in zip(self.bytes_of(a[rare]), self.bytes_of(b[rare]))]
        return equal


def intern(spans: Spans) -> tuple[np.ndarray, np.ndarray]:
    """``(slot, owner)``: each span's slot, and the span that stands for each slot.

    Equal spans share a slot.  All spans probe the table at once; those that find a
    slot taken by other bytes go on to the next one.
    """
    n = len(spans.keys)
    size = 1 << max(2 * n, 1).bit_length()
    table = np.full(size, -1, np.int64)
    left, slot = np.arange(n), np.zeros(n, np.int64)
    at = (spans.keys & np.uint64(size - 1)).astype(np.int64)
    while len(left):
        free = table[at] < 0
        table[at[free]] = left[free]
        owner = table[at]
        found = spans.keys[owner] == spans.keys[left]
        found[found] = spans.same(owner[found], left[found])
        slot[left[found]] = at[found]
        left, at = left[~found], (at[~found] + 1) & (size - 1)
    taken = np.flatnonzero(table >= 0)
    number = np.zeros(size, np.int64)
    number[taken] = np.arange(len(taken))
    return number[slot], table[taken]


class Features:
    """The features of a block of texts: the bucket of every occurrence, text by text."""

    def __init__(self, block: Block, buckets: int):
        starts, ends, first = block.spans(LETTERS)
        self.words = np.diff(first)
        letters = LETTERS[block.data] != SPACE
        # Of the bytes between two words one is kept, as a space, so runs of words are spans.
        kept = letters.copy()
        kept[1:] |= letters[:-1]
        place = np.concatenate([[0], np.cumsum(kept)])
        data = np.where(letters, _LOWER[block.data], np.uint8(32))[kept]
        text = np.repeat(np.arange(len(self.words)), self.words)
        a, b, texts = [], [], []
        for k in range(RUN):
            whole = np.flatnonzero(np.arange(len(starts)) + k < first[text + 1])
            a.append(place[starts[whole]])
            b.append(place[ends[whole + k]])
            texts.append(text[whole])
        texts = np.concatenate(texts)
        spans = Spans(data, np.concatenate(a), np.concatenate(b))
        slot, owner = intern(spans)
        bucket = (spans.checksums(owner)[owner] % buckets).astype("<u2")
        self.buckets = bucket[slot[np.argsort(texts, kind="stable")]]
        self.count = np.bincount(texts, minlength=len(self.words))


def with_buckets(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, n_words, n_features, buckets`` of every document; ``buckets`` has two bytes for each feature."""
    if buckets > 1 << 16:
        raise ValueError("a bucket's number must fit two bytes")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in blocks(batch):
                found = Features(block, buckets)
                bounds = np.concatenate([[0], np.cumsum(2 * found.count)]).astype(np.int32)
                held = pa.Array.from_buffers(pa.binary(), len(found.count),
                                             [None, pa.py_buffer(bounds), pa.py_buffer(found.buckets)])
                yield pa.record_batch({"doc_id": batch.column("doc_id")[rows], "n_words": found.words,
                                       "n_features": found.count, "buckets": held})

    return docs.mapInArrow(extract, "doc_id long, n_words long, n_features long, buckets binary")


def _held(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A few rows at a time, with the buckets of all their features end to end."""
    for at in range(0, len(batch), 256):
        rows = batch.slice(at, 256)
        yield rows, np.frombuffer(b"".join(rows.column("buckets").to_pylist()), "<u2")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, held in _held(batch):
                total += np.bincount(held, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": held, "n": total[held]})

    sums = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():  # one row per bucket at most
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = 10_000) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document.

    Words consist of letters, digits and characters outside ASCII, whatever the case
    of A-Z.  A null text has no words, and a text without words weighs 0.  Repeated rows
    count, and are weighed, as often as they occur.  Other columns are ignored.
    An empty target favours rare buckets; no documents give no rows.
    """
    features = stored(with_buckets(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), buckets), "features")
    wanted = with_buckets(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, held in _held(batch):
                total = np.concatenate([[0], np.cumsum(gains[held])])
                ends = np.cumsum(rows.column("n_features").to_numpy())
                weight = np.diff(total[ends], prepend=0)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_words": rows.column("n_words"),
                                       "n_features": rows.column("n_features"), "weight": weight})

    return features.mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, drawn from a document's id and the seed."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((F.coalesce(drawn, F.lit("0")).cast("double") + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Add ``score`` to the weights, and ``rank`` to the documents drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn, highest score first and then smallest ``doc_id``; others have a null rank.
    """
    scored = stored(importance_weights(docs, target).withColumn(
        "score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "importance")
    entered = F.col("n_words") >= min_words
    order = [F.col("score").desc(), F.col("doc_id"), F.col("weight")]
    ranked = numbered(scored.where(entered), order).withColumn(
        "rank", F.when(F.col("place") < F.floor(F.col("group_rows") * percent / 100), F.col("place") + 1))
    return ranked.drop("place", "group_rows", "group_at").unionByName(
        scored.where(~entered).withColumn("rank", F.lit(None).cast("long")))
