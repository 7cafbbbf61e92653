"""Streams give the batch answer, and a rerun from the checkpoint changes nothing."""

import pytest
from pyspark.sql import functions as F

from helpers import bag
from ledgerlake.operators import catalog, ingest
from ledgerlake.plans import jobs, queries, streams
from ledgerlake.sources.tables import Tables


def test_catalog_stream_equals_catalog(spark, odd):
    want = queries.file_catalog(spark, odd).collect()
    assert bag(streams.catalog_stream(spark, odd).collect()) == bag(want)
    assert bag(streams.catalog_stream(spark, odd).collect()) == bag(want)


def test_ingest_stream_equals_batch(spark, sf001):
    cols = ["topic", "city", "fiscal_year", "month", "row_no", "path", "serial", "is_total"]
    parts = []
    for topic in ("budget_expense", "quadrimester_expense", "local_activities"):
        df = jobs.clean_table(spark, sf001, topic).withColumn("topic", F.lit(topic))
        if "month" not in df.columns:
            df = df.withColumn("month", F.lit(None).cast("string"))
        parts.append(df.select(*cols))
    want = parts[0].unionByName(parts[1]).unionByName(parts[2]).collect()
    got = streams.ingest_reports_stream(spark, sf001).select(*cols).collect()
    assert bag(got) == bag(want)


def in_files(spark, base, name, parts, target):
    """Copy a table into a folder of several files, whose times give the order in which a stream reads them."""
    import os

    for table in os.listdir(base):
        if table != f"{name}.parquet" and not os.path.exists(f"{target}/{table}"):
            os.symlink(f"{base}/{table}", f"{target}/{table}")
    spark.read.parquet(f"{base}/{name}.parquet").repartition(parts).write.parquet(f"{target}/{name}.parquet")


def test_ingest_stream_over_late_files_and_a_restart(spark, sf001, tmp_path, monkeypatch):
    from ledgerlake.streaming import jobs as stream_jobs

    base, root = tmp_path / "base", str(tmp_path / "run")
    base.mkdir()
    in_files(spark, sf001, "landed_files", 3, base)
    whole = stream_jobs.table_stream
    monkeypatch.setattr(stream_jobs, "table_stream", lambda *a: whole(*a, max_files=1))
    clean, calls = stream_jobs.write_clean_table, []

    def breaks_once(*args, **options):
        calls.append(1)
        if len(calls) == 5:
            raise RuntimeError("stopped in the middle of the second batch")
        clean(*args, **options)

    monkeypatch.setattr(stream_jobs, "write_clean_table", breaks_once)
    with pytest.raises(Exception, match="second batch"):
        stream_jobs.ingest_reports_stream(spark, str(base), root)
    got = stream_jobs.ingest_reports_stream(spark, str(base), root)
    for topic in ("budget_expense", "quadrimester_expense", "local_activities"):
        want = ingest.ingest(Tables(spark, sf001), topic).rows.select("path", "row_no").collect()
        assert bag(got.where(F.col("topic") == topic).select("path", "row_no").collect()) == bag(want)


def sequential_listing(spark, base):
    """Apply valid requests one at a time in submission order (the rule, spelled out)."""
    t = Tables(spark, base)
    listing = {r.path: ("stored", r.length, r.modification_time)
               for r in t.landed_files.select("path", "length", "modification_time").collect()}
    valid = catalog.validate_upload_keys(t.upload_requests, t.municipalities).where(
        F.col("reject_reason").isNull()).collect()
    for r in sorted(valid, key=lambda r: (r.submitted_at, r.request_id)):
        if r.action == "add" and r.target_path not in listing:
            listing[r.target_path] = ("uploaded", r.size, r.submitted_at)
        elif r.action == "remove":
            listing.pop(r.target_path, None)
    return [(p, s, n, m) for p, (s, n, m) in listing.items()]


def test_dataset_requests_stream_equals_sequential(spark, odd, sf001):
    for base in (sf001, odd):
        got = streams.apply_dataset_requests_stream(spark, base).select(
            "path", "source", "size", "modification_time").collect()
        assert bag(got) == bag(sequential_listing(spark, base))


def test_request_rate_matches_batch(spark, sf001):
    events = Tables(spark, sf001).api_requests.dropDuplicates(["event_id"])
    want = events.groupBy("route", F.date_trunc("minute", "ts").alias("m")).agg(
        F.count("*").alias("n"), F.countDistinct("client_ip").alias("c")).collect()
    got = streams.request_rate_per_minute(spark, sf001).collect()
    assert bag((r.route, r.window_start.replace(tzinfo=None), r.n_requests, r.n_clients) for r in got) == \
        bag((r.route, r.m, r.n, r.c) for r in want)


@pytest.fixture()
def small_batches(monkeypatch):
    """Streams take one file a batch, and stored tables start a generation every two batches."""
    from functools import partial

    from ledgerlake.streaming import jobs as stream_jobs

    whole, log = stream_jobs.table_stream, stream_jobs.CompactedLog
    monkeypatch.setattr(stream_jobs, "table_stream", lambda *a: whole(*a, max_files=1))
    monkeypatch.setattr(stream_jobs, "CompactedLog", partial(log, every=2))
    return stream_jobs


def test_catalog_and_requests_stay_right_over_generations(spark, odd, tmp_path, small_batches):
    from ledgerlake.sources.tables import folder_names

    base, root = tmp_path / "base", str(tmp_path / "run")
    base.mkdir()
    in_files(spark, odd, "landed_files", 5, base)
    got = small_batches.catalog_stream(spark, str(base), root)
    assert bag(got.collect()) == bag(queries.file_catalog(spark, odd).collect())
    assert folder_names(spark, f"{root}/catalog") == ["00000000", "00000001", "00000002"]
    assert sum("00000002" not in f for f in got.inputFiles()) == 0

    # Requests in any order of arrival, so late ones must take their place.
    base, root = tmp_path / "requests", str(tmp_path / "requests-run")
    base.mkdir()
    in_files(spark, odd, "upload_requests", 5, base)
    got = small_batches.apply_dataset_requests_stream(spark, str(base), root).select(
        "path", "source", "size", "modification_time").collect()
    assert bag(got) == bag(sequential_listing(spark, odd))


def test_late_requests_between_an_add_and_its_removal(spark):
    """Requests made up for the test; folding what arrived so far must not change what late ones do."""
    import datetime as dt
    import itertools

    from ledgerlake.streaming.jobs import REQUESTS_SCHEMA, apply_requests, requests_that_matter

    day = [dt.datetime(2024, 1, n) for n in range(1, 6)]
    made = [(1, "add", "p", day[0], 10), (2, "remove", "p", day[1], None), (3, "add", "p", day[2], 30),
            (4, "add", "p", day[3], 40), (5, "remove", "q", day[4], None)]
    landed = spark.createDataFrame([("p", 1, day[0]), ("q", 2, day[0])],
                                   "path string, length bigint, modification_time timestamp_ntz")
    schema = f"{REQUESTS_SCHEMA}, batch_id long"
    for early in itertools.combinations(made, 3):
        first = requests_that_matter(spark.createDataFrame([(*r, 0) for r in early], schema))
        rest = spark.createDataFrame([(*r, 1) for r in made if r not in early], schema).drop("batch_id")
        got = apply_requests(requests_that_matter(first.unionByName(rest).withColumn("batch_id", F.lit(1))), landed)
        assert {(r.path, r.present, r.size) for r in got.collect()} >= {("p", True, 30)}
        assert [r.present for r in got.collect() if r.path == "q"] == [False]


def test_throttling_over_late_events(spark, sf001, tmp_path, small_batches):
    """Every seventh event of the hour before a file ends is delivered with the next file."""
    import time

    base, root = tmp_path / "base", str(tmp_path / "run")
    base.mkdir()
    events = Tables(spark, sf001).api_requests
    start, end = events.agg(F.min("ts"), F.max("ts")).first()
    cuts = [start + (end - start) * k / 3 for k in (1, 2, 3)]
    sent = F.lit(0)
    for cut in cuts[:-1]:
        late = (F.col("event_id") % 7 == 0) & (F.col("ts") >= F.lit(cut) - F.expr("interval 1 hour"))
        sent = sent + ((F.col("ts") >= F.lit(cut)) | late).cast("int")
    for part in range(3):
        events.where(sent == part).coalesce(1).write.mode("append").parquet(f"{base}/api_requests.parquet")
        time.sleep(0.1)
    got = small_batches.throttle_requests_stream(spark, str(base), root)
    assert bag(got.collect()) == bag(queries.throttle_requests(spark, sf001).collect())
    logged = spark.read.parquet(f"{root}/decisions")
    assert got.count() <= logged.count() < 1.2 * got.count()
