"""The corpus pipeline on documents made up for the test, each stage and the whole run."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(spark, documents, prose, tmp_path_factory):
    """A folder with documents, labels and a benchmark; toxic texts hold words of their own."""
    item = prose(900, 25)
    rows = {i: prose(i, 60) for i in range(120)}
    rows |= {i: prose(i, 30) + " hatzu vilzu drekzu " * 6 for i in range(200, 260)}
    rows |= {300: rows[5], 301: rows[5] + " more", 302: f"{prose(7000, 30)} {item} {prose(7001, 30)}", 303: None, 304: ""}
    base = str(tmp_path_factory.mktemp("corpus"))
    sources = lambda i: None if i % 7 == 0 else "web" if i % 3 else "books"
    docs = documents([(i, text, sources(i)) for i, text in rows.items()])
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 0, int(200 <= i < 260)) for i in rows], "doc_id long, quality int, toxic int").write.parquet(
        f"{base}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_each_stage_takes_effect_and_keeps_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumns({"n": F.lit(1), "_id": F.lit("x")})
    kept = [{r.doc_id for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, corpus)
        assert out.columns == docs.columns, name
        out.write.parquet(f"{corpus}/stage-{name}")
        docs = spark.read.parquet(f"{corpus}/stage-{name}")
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] - kept[1] == set(range(200, 260))
    assert kept[1] - kept[2] == {300, 301}
    assert kept[2] - kept[3] == {302}


def test_whole_run(spark, corpus):
    found = corpus_pipeline.run(spark, corpus).collect()
    times = Counter(r.doc_id for r in found)
    assert set(times) <= set(range(120)) and max(times.values()) <= 3
    assert all(0 <= r.shard < 16 for r in found)
    assert len({(r.doc_id, r.shard) for r in found}) == len(times)


def test_no_documents(spark, corpus):
    none = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, corpus).count() == 0, name
