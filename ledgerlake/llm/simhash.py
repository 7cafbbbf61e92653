"""SimHash document fingerprints and search within a Hamming radius.

A document's terms are its pairs of neighbouring words, its start and end
counting as words.  Every distinct term votes on each bit with its hash, by the
square root of its count.  Similar texts share most votes, so their fingerprints
differ in few bits.

To find all fingerprints within radius ``r``, the bits are cut into more than
``r / 2`` blocks.  Two fingerprints that differ in at most ``r`` bits differ in at
most one bit of some block, so looking up every block of a query, as it is and
with each of its bits flipped, finds every match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.llm.text import Block, mix, seeds, shingles

BITS = 128
#: One changed word in a text of 200 flips 5 or 6 bits on average, three flip about 10.
NEAR = 12


def fingerprint_block(block: Block) -> np.ndarray:
    """One row of 16 bytes per text; a text without words has an all-zero fingerprint."""
    words, first = block.tokens()
    out = np.zeros((len(first) - 1, BITS // 8), np.uint8)
    edge = seeds(2, salt=3)
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if a == b:
            continue
        line = np.concatenate([edge[:1], words[a:b], edge[1:]])
        terms, counts = np.unique(shingles(line, np.array([0, len(line)]), 2)[0], return_counts=True)
        weights = np.sqrt(counts).astype(np.float32)
        ones = np.zeros(BITS, np.float32)
        for at in range(0, len(terms), 1 << 14):
            part = terms[at:at + (1 << 14)]
            hashes = np.stack([part, mix(part ^ edge[0])], axis=1).view(np.uint8)
            ones += weights[at:at + (1 << 14)] @ np.unpackbits(hashes, axis=1).astype(np.float32)
        out[i] = np.packbits(ones > weights.sum() / 2)
    return out


def _hex(rows: np.ndarray) -> list[str]:
    return [r.tobytes().hex() for r in rows]


@F.pandas_udf(StringType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """SimHash of each text, as 32 hex digits.  Equal texts give equal fingerprints; null is empty."""
    for batch in texts:
        found, part, size = [], [], 0
        for t in batch:
            part.append(t)
            size += len(t or "")
            if size >= 1 << 20:
                found += _hex(fingerprint_block(Block.of(part)))
                part, size = [], 0
        yield pd.Series(found + _hex(fingerprint_block(Block.of(part))), dtype=object)


def _halves(fp: Column) -> list[Column]:
    """The fingerprint as four 32-bit numbers."""
    return [F.conv(F.substring(fp, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    parts = [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_halves(a), _halves(b))]
    return parts[0] + parts[1] + parts[2] + parts[3]


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = NEAR) -> DataFrame:
    """All pairs ``query, match, distance`` of distinct fingerprints at most ``radius`` bits apart.

    Both inputs need a column ``fingerprint``; nulls and other columns are
    ignored, and copies collapse into one fingerprint before any join.  A
    fingerprint matches itself at distance 0.  A pair may meet in several
    blocks; only the first of them reports it.  The sides are merged, never
    broadcast: they compress so well that Spark would send tables many times the
    size it expects through the driver.
    """
    # At least three blocks, so that the bits of one fit a long.
    n = max(3, radius // 2 + 1)
    if n > BITS // 8:
        raise ValueError("the radius must leave blocks of eight bits or more")
    cuts = np.linspace(0, BITS // 4, n + 1).astype(int).tolist()
    flips = F.array(*[F.lit(x).cast("long") for x in [0, *(1 << i for i in range(4 * max(np.diff(cuts))))]])

    def bits(fp: Column, i: int) -> Column:
        return F.conv(F.substring(fp, cuts[i] + 1, cuts[i + 1] - cuts[i]), 16, 10).cast("long")

    def by_block(df: DataFrame, name: str) -> DataFrame:
        fp = F.col("fingerprint")
        return (df.select(fp).where(fp.isNotNull()).distinct()
                .select(fp.alias(name), F.posexplode(F.array(*[bits(fp, i) for i in range(n)])).alias("block", "bits")))

    a, b = F.col("query"), F.col("match")
    first = F.lit(None).cast("int")
    for i in reversed(range(n)):
        first = F.when(F.bit_count(bits(a, i).bitwiseXOR(bits(b, i))) <= 1, F.lit(i)).otherwise(first)
    asked = by_block(queries, "query").withColumn("flip", F.explode(flips)).select(
        "query", "block", F.col("bits").bitwiseXOR(F.col("flip")).alias("bits"))
    return (asked.join(by_block(fingerprints, "match").hint("merge"), ["block", "bits"])
            .where((distance(a, b) <= radius) & (F.col("block") == first))
            .select("query", "match", distance(a, b).alias("distance")))


def with_next(rows: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Add ``next_<column>``: the values of the following row, by falling ``key``.

    After the last row comes the first; a lone row follows itself.  A null key
    comes last, and rows with equal keys follow one another in the order of
    their hashed values.  Rows are shuffled once, in ranges of keys of about
    equal counts; the first row of every range is also sent to the range before
    it, which needs it for its last row.
    """
    spark = rows.sparkSession
    keyed = rows.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = keyed.select(F.percentile_approx("_key", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0]
    edges = np.unique(np.array(cuts or [], np.int64))

    def range_at(keys: np.ndarray) -> np.ndarray:
        return len(edges) - np.searchsorted(edges, keys, "left")

    range_of = F.pandas_udf(lambda keys: pd.Series(range_at(keys.to_numpy())), "long")
    # One row per range.
    heads = keyed.groupBy(range_of("_key").alias("range")).agg(F.max("_key").alias("head")).orderBy("range").collect()
    before = {heads[i]["head"]: heads[i - 1]["range"] for i in range(len(heads))}

    @F.pandas_udf("array<long>")
    def places(keys: pd.Series) -> pd.Series:
        own = 2 * range_at(keys.to_numpy())
        return pd.Series([[r, 2 * before[k] + 1] if k in before else [r] for r, k in zip(own.tolist(), keys.tolist())])

    placed = keyed.withColumn("_place", F.explode(places("_key")))
    lent = F.col("_place") % 2
    order = Window.partitionBy(F.floor(F.col("_place") / 2)).orderBy(lent, F.desc("_key"), F.xxhash64(*columns))
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return placed.withColumns(following).where(lent == 0).drop("_key", "_place")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its last third replaced by the next document's start.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``, one row per row of ``docs``.  Lengths are in code
    points; null texts are empty, and an empty text is its own edited text.
    Only ``doc_id`` and ``text`` are read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts.withColumn("fingerprint", fingerprint("text")), "doc_id", ("text", "fingerprint"))
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    edited = rows.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", F.concat(
        F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut)).alias("edited"))
    marked = edited.select("doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                           "fingerprint", fingerprint("edited").alias("edited_fingerprint"), "next_fingerprint")
    return marked.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                         likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
