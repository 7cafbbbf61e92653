"""The corpus operators applied to whole tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    decontamination,
    html_text,
    licenses,
    masked_lm,
    merkle,
    mixing,
    near_duplicates,
    quality,
    resampling,
    sharding,
    simhash,
    toxicity,
)
from ledgerlake.session import ship_package
from ledgerlake.sources.tables import read_table, stored


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, base, name)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """SimHash of every document and of its edited copy, with how alike they are.

    ``near_count`` and ``near_docs`` are filled for every twentieth ``doc_id``: how
    many other documents have a fingerprint within ``simhash.NEAR`` bits of the
    document's, and the smallest ``doc_id`` of each such fingerprint, its own included.
    """
    found = stored(simhash.compare_edited(_table(spark, base, "documents")), "fingerprints")
    asked = found.where(F.col("doc_id") % 20 == 0)
    holders = found.groupBy(F.col("fingerprint").alias("match")).agg(F.count("*").alias("n"), F.min("doc_id").alias("doc"))
    # Merged, so that the driver holds none of these tables, which grow with the documents.
    near = (simhash.near_fingerprints(asked, found).join(holders.hint("merge"), "match").groupBy(F.col("query").alias("_fp"))
            .agg((F.sum("n") - 1).alias("near_count"), F.sort_array(F.collect_list("doc")).alias("near_docs")))
    return found.join(near.hint("merge"), (F.col("fingerprint") == F.col("_fp")) & (F.col("doc_id") % 20 == 0), "left").drop("_fp")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard among 16, and among 17."""
    return sharding.assign_shards(_table(spark, base, "documents"), shards=16)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix takes that holds sources to the weights 5, 2, 1."""
    return mixing.taken_words(mixing.mix_sources(_table(spark, base, "documents"), weights=(5, 2, 1), limit=3))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, base, "documents"), k=4, percent=80)


def benchmark_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the place and length of the overlap."""
    return decontamination.find_overlaps(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.score_quality(_table(spark, base, "documents"), _table(spark, base, "labels"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    docs = _table(spark, base, "documents")
    return toxicity.score_toxicity(docs, docs, _table(spark, base, "labels"))


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    return masked_lm.score_likelihood(_table(spark, base, "documents"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License notices found in documents."""
    return licenses.scan_licenses(_table(spark, base, "documents"), licenses.notices(spark))


def dataset_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Merkle root, leaf and proof digest of every document, and a check that finds altered texts.

    The texts of a third of the documents are checked in lower case, as if a copy of
    the dataset had been altered; ``verified`` is false where that changed anything.
    """
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found = merkle.manifest(_table(spark, base, "documents"),
                            F.when(altered, merkle.lower_ascii(F.col("text"))).otherwise(F.col("text")))
    siblings = F.replace(F.replace("proof", F.lit("*"), F.lit("")), F.lit("/"), F.lit(""))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """A draw of one in twenty documents that resemble the benchmark's texts, with everyone's weight and score."""
    return resampling.resample(_table(spark, base, "documents"), _table(spark, base, "benchmark"), percent=5).drop("n_words")
