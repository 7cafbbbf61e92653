"""Find license notices in documents with MinHash bands over overlapping windows.

Texts are cut into windows of ``WINDOW`` three-word shingles, one every ``STEP``.
Each window is described by ``BANDS`` minima of hashed shingles, and a notice with
a window of the same minimum in any band is a candidate.  Notices are cut at
every shingle, so a document window that lies inside a long notice equals one of
its windows and always collides.  A notice of three shingles makes up half of the
window around it and collides in one of ten bands with a chance of 999 in 1,000.
Candidates count if the text around the window holds most shingles of the notice.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import stored

SHINGLE = 3
WINDOW = 6
STEP = 3
BANDS = 10

#: Short notices as authors write them, by SPDX license identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def notices(spark: SparkSession, texts: dict[str, str] = NOTICES) -> DataFrame:
    """``license, notice``, one row per notice."""
    return spark.createDataFrame(list(texts.items()), "license string, notice string")


def _with_words(df: DataFrame, text: str) -> DataFrame:
    """Add ``words``: lower-cased runs of letters and digits."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    # One-element explode: the words are split once per row, whatever reads them later.
    return df.withColumn("words", F.explode(F.array(words)))


def _shingle(i: Column) -> Column:
    """Hash of the three words from place ``i``; null if they are fewer."""
    inside = i + (SHINGLE - 1) < F.size("words")
    return F.when(inside, F.xxhash64(*[F.get("words", i + j) for j in range(SHINGLE)]))


def _shingles() -> Column:
    """All shingle hashes of ``words``, in order; none for shorter texts."""
    places = F.sequence(F.lit(0), F.size("words") - SHINGLE)
    return F.when(F.size("words") >= SHINGLE, F.transform(places, _shingle)).otherwise(
        F.array().cast("array<bigint>"))


def _bands(df: DataFrame, keep: str, step: int) -> DataFrame:
    """``keep, start, band, least``: the minima of every window of shingles of ``words``.

    Each band compares shingle hashes after flipping its own choice of bits,
    which orders them anew.
    """
    starts = F.sequence(F.lit(0), F.size("words") - SHINGLE, F.lit(step))
    windows = (df.where(F.size("words") >= SHINGLE).select(keep, "words", F.explode(starts).alias("start"))
               .select(keep, "start", *[_shingle(F.col("start") + i).alias(f"s{i}") for i in range(WINDOW)]))
    flipped = [[F.col(f"s{i}").bitwiseXOR(F.xxhash64(F.lit(band))) for i in range(WINDOW)] for band in range(BANDS)]
    return windows.select(keep, "start", F.posexplode(F.array(*[F.least(*f) for f in flipped])).alias("band", "least"))


def scan_licenses(docs: DataFrame, templates: DataFrame, percent: int = 80) -> DataFrame:
    """Every document and license whose notice it holds.

    ``templates`` has the columns ``license`` and ``notice``.  Returns ``doc_id,
    license, first_shingle, containment``: where the window with the best match
    starts, and the share of the notice's shingles found around it, ``percent`` in a
    hundred at least.  Punctuation and letter case don't count.  Null and short
    texts hold no notice, notices of fewer than three words match nothing, rows
    with a null ``doc_id`` are left out, and repeated rows give one result.  Other
    columns are not read.
    """
    split = _with_words(templates.select("license", "notice"), "notice")
    known = stored(split.select("license", F.array_distinct(_shingles()).alias("wanted")), "license-notices")
    bands = stored(_bands(split, "license", 1).select("license", "band", "least").distinct(), "license-bands")
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    near = _bands(_with_words(texts, "text"), "doc_id", STEP).join(bands, ["band", "least"])
    found = stored(near.select("doc_id", "license", "start").distinct(), "license-candidates")

    starts = found.groupBy("doc_id", "license").agg(F.sort_array(F.collect_set("start")).alias("starts"))
    full = _with_words(texts.join(found.select("doc_id").distinct(), "doc_id", "left_semi"), "text")
    pairs = full.select("doc_id", F.explode(F.array(_shingles())).alias("shingles")).join(starts, "doc_id").join(
        known.select("license", "wanted"), "license")
    size = F.size("wanted")

    def share(start: Column) -> Column:
        begin = F.greatest(start - size, F.lit(0))
        around = F.slice("shingles", begin + 1, 2 * size + WINDOW)
        return F.struct((F.size(F.array_intersect("wanted", around)) / size).alias("containment"),
                        (-start).alias("before"))

    best = F.array_max(F.transform("starts", share))
    return (pairs.select("doc_id", "license", best.alias("best")).where(F.col("best.containment") >= percent / 100)
            .groupBy("doc_id", "license").agg(F.max("best").alias("best"))
            .select("doc_id", "license", (-F.col("best.before")).alias("first_shingle"), "best.containment"))
