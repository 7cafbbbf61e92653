"""Streaming jobs over the landing listing and the request logs.

Every job reads a table as a file stream, writes each micro-batch to an
idempotent log (:mod:`ledgerlake.streaming.logs`) under a checkpointed run
folder, and resolves the log into its final table.  A restart resumes from
the checkpoint; a replayed batch overwrites its own log folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerlake.functions.columns import REPORT_TOPICS, path_part
from ledgerlake.operators import catalog
from ledgerlake.operators.throttle import MICROS, Bucket, exact, reset_gap_micros
from ledgerlake.plans.jobs import read_clean_table, write_clean_table
from ledgerlake.sources.tables import SubsetTables, Tables, as_instant
from ledgerlake.streaming.logs import CompactedLog, batch_writer, latest_by_key, read_log, run_available, table_stream

# ------------------------------------------------------------------ catalog


CATALOG_SCHEMA = ("path string, city string, category string, period string, year string, month string, "
                  "file_name string, type string, modified timestamp, size bigint")


def catalog_stream(spark: SparkSession, base: str, root: str) -> DataFrame:
    """File catalog kept current from the landing listing read as a stream."""
    listing = table_stream(spark, base, "landed_files").select("path", "modification_time", "length")
    table = CompactedLog(spark, f"{root}/catalog", CATALOG_SCHEMA,
                         lambda rows: latest_by_key(rows, ["path"], order=("modified", "batch_id")))
    run_available(listing.writeStream.foreachBatch(lambda b, n: table.write(catalog.file_catalog(b), n)),
                  f"{root}/_checkpoint")
    return table.read().drop("batch_id")


# ------------------------------------------------------------------ ingest


FILES_SCHEMA = "path string, modification_time timestamp, city string, topic string, period string"
FOLDER_KEYS = ["city", "topic", "period"]
STACK_COLUMNS = ("topic", "city", "fiscal_year", "month", "row_no", "path", "serial", "is_total")


def ingest_reports_stream(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Clean newly landed workbooks into the clean tables below ``root/clean``, as files arrive.

    Each micro-batch adds its files to those ``seen`` so far and brings the reports of the
    folders it touches up to date, judging all files seen in them at their latest
    modification time.  A replayed batch finds its workbooks cleaned and writes
    nothing.  Returns the columns that the three layouts share.
    """
    full = Tables(spark, base)
    arriving = table_stream(spark, base, "landed_files").select("path", "modification_time").where(
        F.col("path").endswith(".xlsx") & path_part("path", 3).isin(*REPORT_TOPICS)
    )

    seen = CompactedLog(spark, f"{root}/seen", FILES_SCHEMA,
                        lambda rows: latest_by_key(rows, ["path"], order=("modification_time", "batch_id")))

    def clean(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("path", as_instant("modification_time").alias("modification_time"),
                             *[path_part("path", i + 2).alias(k) for i, k in enumerate(FOLDER_KEYS)])
        seen.write(files, batch_id)
        latest = seen.read().join(files.select(*FOLDER_KEYS).distinct(), FOLDER_KEYS, "left_semi").select(
            "path", "modification_time")
        subset = SubsetTables(full, latest)
        for topic in REPORT_TOPICS:
            write_clean_table(subset, topic, f"{root}/clean", complete=False)

    run_available(arriving.writeStream.foreachBatch(clean), f"{root}/_checkpoint")
    stacked = []
    for topic in REPORT_TOPICS:
        rows = read_clean_table(spark, f"{root}/clean", topic).withColumn("topic", F.lit(topic))
        if "month" not in rows.columns:
            rows = rows.withColumn("month", F.lit(None).cast("string"))
        stacked.append(rows.select(*STACK_COLUMNS))
    return reduce(DataFrame.unionByName, stacked)


# ------------------------------------------------------------------ throttle

THROTTLE_OUT = "event_id long, client_ip string, ts timestamp, admitted boolean, tokens_after double"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class ThrottleProcessor(StatefulProcessor):
    """Keeps a client's bucket and, as entries of their own, the events that a late row may still precede.

    ``bucket`` is the bucket before the oldest of these events.  Each entry holds the decision
    last given, so a batch writes and returns only the decisions that are new or changed.
    """

    def __init__(self, capacity: float, rate: float, block: float, lateness_us: int):
        self.settings, self.lateness_us = (capacity, rate, block), lateness_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.bucket = handle.getValueState("bucket", "tokens string, last_refill long, blocked_until long, latest long")
        self.recent = handle.getMapState("recent", "ts_us long, event_id long", "admitted boolean, tokens double")

    def _expiry(self, latest: int) -> int:
        """When, in milliseconds, any later event finds a full bucket."""
        return (latest + self.lateness_us + reset_gap_micros(*self.settings)) // 1000 + 1

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        bucket, latest = Bucket(*self.settings), None
        if self.bucket.exists():
            tokens, bucket.last_refill, bucket.blocked_until, latest = self.bucket.get()
            bucket.tokens = exact(tokens)
            self.handle.deleteTimer(self._expiry(latest))
        known = {tuple(k): tuple(v) for k, v in self.recent.iterator()}
        events = set(known)
        for part in rows:
            events.update(zip(part["ts_us"].tolist(), part["event_id"].tolist()))
        latest = max(t for t, _ in events) if latest is None else max(latest, *(t for t, _ in events))
        settled, decided = None, []
        for t, event in sorted(events):
            recent = t >= latest - self.lateness_us
            if recent and settled is None:
                settled = (str(bucket.tokens), bucket.last_refill, bucket.blocked_until)
            admitted, _ = bucket.decide(t)
            decision = (admitted, float(bucket.tokens / MICROS))
            if known.get((t, event)) != decision:
                decided.append((event, t, *decision))
                if recent:
                    self.recent.updateValue((t, event), decision)
            if not recent and (t, event) in known:
                self.recent.removeKey((t, event))
        self.bucket.update((*(settled or (str(bucket.tokens), bucket.last_refill, bucket.blocked_until)), latest))
        self.handle.registerTimer(self._expiry(latest))
        if decided:
            event_id, ts, admitted, tokens = zip(*decided)
            yield pd.DataFrame({"event_id": event_id, "client_ip": key[0], "ts": pd.to_datetime(ts, unit="us", utc=True),
                                "admitted": admitted, "tokens_after": tokens})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.bucket.clear()
        self.recent.clear()
        return iter([])

    def close(self) -> None:
        pass


def throttle_requests_stream(spark: SparkSession, base: str, root: str, capacity: float = 35, rate: float = 1,
                             block: float = 15, lateness: str = "2 hours", lateness_us: int = 2 * 3600 * MICROS
                             ) -> DataFrame:
    """Token-bucket decisions over the request log read as a stream, in event-time order per client.

    Events up to ``lateness`` old wait in the client's state, one entry each, for late
    rows that precede them.  Only decisions that a batch makes or changes are
    logged, and the latest one per event is final.  Duplicate deliveries collapse within
    the watermark, and a client's state goes once it is idle.
    """
    events = (
        table_stream(spark, base, "api_requests")
        .select("event_id", "client_ip", as_instant("ts").alias("ts"))
        .withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
        .withColumn("ts_us", F.unix_micros("ts"))
    )
    decided = events.groupBy("client_ip").transformWithStateInPandas(
        ThrottleProcessor(capacity, rate, block, lateness_us), THROTTLE_OUT, "Update", "EventTime")
    sink = batch_writer(root, lambda b, _: {"decisions": b})
    before = spark.conf.get(STATE_STORE)
    # State of several variables needs this store.  A query keeps the setting that it starts with.
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        run_available(decided.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint")
    finally:
        spark.conf.set(STATE_STORE, before)
    log = read_log(spark, root, "decisions", THROTTLE_OUT)
    return latest_by_key(log, ["event_id"]).drop("batch_id")


# ------------------------------------------------------------------ request rate


def request_rate_per_minute(spark: SparkSession, base: str, root: str, lateness: str = "2 hours") -> DataFrame:
    """Requests and distinct clients per route and event-time minute, from the log as a stream."""
    events = (
        table_stream(spark, base, "api_requests")
        .select("event_id", "client_ip", "route", as_instant("ts").alias("ts"))
        .withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    # One row per client, so no state holds a set of clients.
    per_client = events.groupBy(F.window("ts", "1 minute").alias("w"), "route", "client_ip").agg(
        F.count("*").alias("n")).select("route", F.col("w.start").alias("window_start"), "client_ip", "n")
    sink = batch_writer(root, lambda b, _: {"minutes": b})
    run_available(per_client.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint")
    log = read_log(spark, root, "minutes", "route string, window_start timestamp, client_ip string, n bigint")
    return latest_by_key(log, ["route", "window_start", "client_ip"]).groupBy("route", "window_start").agg(
        F.sum("n").alias("n_requests"), F.count("*").alias("n_clients"))


# ------------------------------------------------------------------ dataset requests

REQUESTS_SCHEMA = "request_id bigint, action string, path string, submitted_at timestamp_ntz, length bigint"
CHANGES_SCHEMA = "path string, present boolean, source string, size bigint, modification_time timestamp"


def _with_last_removal(requests: DataFrame) -> DataFrame:
    """Add ``at``, a request's place in submission order, and ``removed_at``, that of its path's last removal."""
    ordered = requests.withColumn("at", F.struct("submitted_at", "request_id"))
    removals = ordered.where(F.col("action") == "remove").groupBy("path").agg(F.max("at").alias("removed_at"))
    return ordered.join(removals, "path", "left")


def requests_that_matter(requests: DataFrame) -> DataFrame:
    """Leave out requests that a later removal of the same path undoes, whatever else may still arrive late."""
    kept = _with_last_removal(requests.drop("batch_id").distinct())
    return kept.where(F.col("removed_at").isNull() | (F.col("at") >= F.col("removed_at"))).drop("at", "removed_at")


def apply_requests(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """What becomes of every requested path: ``path, present, source, size, modification_time``.

    Requests count in ``(submitted_at, request_id)`` order.  Adds never overwrite and
    removals of absent files do nothing, so the last request decides whether a path
    is there.  Its content is that of the first add after the last removal, or the
    landed file if it was never removed.
    """
    known = _with_last_removal(requests)
    added = (F.col("action") == "add") & (F.col("removed_at").isNull() | (F.col("at") > F.col("removed_at")))
    paths = known.groupBy("path").agg(
        F.max(F.struct("at", "action"))["action"].alias("last"), F.max("removed_at").alias("removed_at"),
        F.min(F.when(added, F.struct("at", "length"))).alias("upload"))
    landed = listing.select("path", "length", "modification_time", F.lit(True).alias("landed"))
    original = F.col("landed").isNotNull() & F.col("removed_at").isNull()
    return paths.join(landed, "path", "left").select(
        "path", (F.col("last") == "add").alias("present"),
        F.when(original, "stored").otherwise("uploaded").alias("source"),
        F.when(original, F.col("length")).otherwise(F.col("upload.length")).alias("size"),
        as_instant(F.when(original, F.col("modification_time")).otherwise(F.col("upload.at.submitted_at"))).alias(
            "modification_time"))


def apply_dataset_requests_stream(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Landing listing after applying dashboard requests read as a stream.

    Each batch validates its requests against the city table, works out anew the paths
    they name and upserts these into the table ``changes`` below ``root``.  The result
    is the landed files with the changes laid over them.  A request that arrives late
    still takes its place in submission order.  A folder whose files are all removed
    has no rows left.
    """
    full = Tables(spark, base)
    landed = full.landed_files.select("path", "length", "modification_time")
    requests = CompactedLog(spark, f"{root}/requests", REQUESTS_SCHEMA, requests_that_matter)
    changes = CompactedLog(spark, f"{root}/changes", CHANGES_SCHEMA, lambda rows: latest_by_key(rows, ["path"]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        valid = catalog.validate_upload_keys(batch, full.municipalities).where(F.col("reject_reason").isNull()).select(
            "request_id", "action", F.col("target_path").alias("path"), "submitted_at", F.col("size").alias("length"))
        requests.write(valid, batch_id)
        named = requests.read().join(valid.select("path").distinct(), "path", "left_semi")
        changes.write(apply_requests(named, landed), batch_id)

    run_available(table_stream(spark, base, "upload_requests").writeStream.foreachBatch(apply), f"{root}/_checkpoint")
    changed = changes.read().drop("batch_id")
    untouched = landed.join(changed, "path", "left_anti").select(
        "path", F.lit("stored").alias("source"), F.col("length").alias("size"),
        as_instant("modification_time").alias("modification_time"))
    return untouched.unionByName(changed.where("present").drop("present"))
