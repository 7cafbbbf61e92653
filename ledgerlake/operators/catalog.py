"""The landing folder as tables: catalog, digests, requests, partitions.

The landing listing ``landed_files(path, modification_time, length,
content)`` is the storage of record.  These jobs read it (the ``content``
column only where bytes matter), validate upload and delete requests against
it, and compute what an upsert or delete would change.  All of them are
joins and aggregates; file bytes are reduced to SHA-256 digests on the
executors before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (
    ALL_TOPICS,
    BS_MONTHS,
    REPORT_TOPICS,
    amount_text,
    banner_fiscal_year,
    banner_period,
    classify_period,
    content_digest,
    devanagari_fiscal_year,
    file_type,
    is_blank,
    landing_path,
    path_depth,
    path_part,
    PLAIN_DECIMAL,
)
from ledgerlake.operators.layouts import LAYOUTS
from ledgerlake.sources.tables import as_instant

CATALOG_COLUMNS = ("path", "city", "category", "period", "year", "month", "file_name", "type", "modified", "size")


def file_catalog(listing: DataFrame) -> DataFrame:
    """One row per file three folders below ``landing``: keys parsed from the path."""
    parts = F.split("path", "/")
    files = listing.where((F.size(parts) == 5) & (F.element_at(parts, 1) == "landing"))
    year, month = classify_period(path_part("path", 4))
    return files.select(
        "path",
        path_part("path", 2).alias("city"),
        path_part("path", 3).alias("category"),
        path_part("path", 4).alias("period"),
        year.alias("year"),
        month.alias("month"),
        path_part("path", 5).alias("file_name"),
        file_type(path_part("path", 5)).alias("type"),
        as_instant("modification_time").alias("modified"),
        F.col("length").alias("size"),
    )


def content_digests(listing: DataFrame) -> DataFrame:
    """SHA-256 of every landed file, computed where the bytes are."""
    return listing.select("path", content_digest("content").alias("sha256"),
                          F.octet_length("content").cast("long").alias("size"))


def validate_upload_keys(requests: DataFrame, municipalities: DataFrame) -> DataFrame:
    """First broken partition-key rule of each request, and its landing path when valid.

    Repeated rows are one request.  Rules, in order: both year and month set;
    unknown city; unknown month; ``/`` in the year; neither period set;
    unknown topic.  Values are compared exactly.  A column ``content`` is replaced
    by ``incoming_sha256`` and ``size``, so file bytes are never shuffled.
    """
    if "content" in requests.columns:
        requests = requests.withColumns({
            "incoming_sha256": content_digest("content"),
            "size": F.octet_length("content").cast("long"),
        }).drop("content")
    # Repeated rows of a request are exact copies, so a plain distinct (a hash
    # aggregate, no sort) collapses them.
    distinct = requests.distinct()
    known = municipalities.select(F.col("city").alias("_known")).distinct()
    r = distinct.join(known, F.col("city") == F.col("_known"), "left")
    reason = (
        F.when(F.col("month").isNotNull() & F.col("year").isNotNull(), F.lit("month_and_year"))
        .when(F.col("_known").isNull(), F.lit("unknown_city"))
        .when(F.col("month").isNotNull() & ~F.col("month").isin(*BS_MONTHS), F.lit("unknown_month"))
        .when(F.col("year").contains("/"), F.lit("slash_in_year"))
        .when(F.col("month").isNull() & F.col("year").isNull(), F.lit("no_period"))
        .when(~F.col("category").isin(*ALL_TOPICS), F.lit("unknown_topic"))
    )
    period = F.coalesce("year", "month")
    return r.select(
        "*",
        reason.alias("reject_reason"),
    ).withColumn(
        "target_path",
        F.when(F.col("reject_reason").isNull(), landing_path("city", "category", period, "file_name")),
    ).withColumn(
        "folder",
        F.when(F.col("reject_reason").isNull(),
               F.concat(F.concat_ws("/", F.lit("landing"), "city", "category", period), F.lit("/"))),
    ).drop("_known")


def add_uploaded_files(validated: DataFrame, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcome of every add request, and the ``path, request_id, submitted_at`` of the files it appends.

    Requests run in (submitted_at, request_id) order, so for each target path
    only the first valid request can add it, and only when the listing does
    not hold it yet; every later one reports ``exists``.
    """
    adds = validated.where(F.col("action") == "add")
    valid = adds.where(F.col("reject_reason").isNull())
    first = valid.groupBy("target_path").agg(
        F.min(F.struct("submitted_at", "request_id")).alias("_first")
    ).select("target_path", F.col("_first.request_id").alias("_first_id"))
    present = listing.select(F.col("path").alias("target_path")).withColumn("_present", F.lit(True))
    judged = adds.join(first, "target_path", "left").join(present, "target_path", "left")
    outcome = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("_present") | (F.col("request_id") != F.col("_first_id")), F.lit("exists"))
        .otherwise(F.lit("added"))
    )
    judged = judged.withColumn("outcome", outcome)
    result = judged.select("request_id", "target_path", "outcome")
    added = judged.where(F.col("outcome") == "added").select(
        F.col("target_path").alias("path"), "request_id", "submitted_at")
    return result, added


def remove_datasets(validated: DataFrame, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcome of every remove request, and the ``path`` of every deleted file.

    Every request sees the listing as it was before the job.  A partition is
    emptied when no file remains in its folder after all deletions.
    """
    removes = validated.where(F.col("action") == "remove")
    paths = listing.select("path").where(path_depth("path") >= 5)
    paths = paths.withColumn(
        "folder", F.concat(F.concat_ws("/", *[path_part("path", i) for i in range(1, 5)]), F.lit("/"))
    )
    folders = paths.groupBy("folder").agg(F.count("*").alias("_n_in_folder"))
    present = listing.select(F.col("path").alias("target_path")).withColumn("_present", F.lit(True))
    judged = removes.join(folders, "folder", "left").join(present, "target_path", "left")
    outcome = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("_n_in_folder").isNull(), F.lit("folder_missing"))
        .when(F.col("_present").isNull(), F.lit("file_missing"))
        .otherwise(F.lit("deleted"))
    )
    judged = judged.withColumn("outcome", outcome)
    deleted = judged.where(F.col("outcome") == "deleted").select("folder", "target_path").distinct()
    gone = deleted.groupBy("folder").agg(F.count("*").alias("_n_deleted"))
    judged = judged.join(gone, "folder", "left")
    remaining = F.coalesce("_n_in_folder", F.lit(0)) - F.coalesce("_n_deleted", F.lit(0))
    emptied = F.when(F.col("folder").isNotNull(), remaining == 0)
    result = judged.select("request_id", "target_path", "outcome", emptied.alias("partition_emptied"))
    return result, deleted.select(F.col("target_path").alias("path"))


def detect_file_changes(validated: DataFrame, listing: DataFrame) -> DataFrame:
    """Per target path of the valid add requests: new, modified or unchanged, by digest."""
    incoming = latest_incoming(validated)
    stored = listing.select(F.col("path").alias("target_path"), content_digest("content").alias("stored_sha256"))
    out = incoming.join(stored, "target_path", "left")
    status = (
        F.when(F.col("stored_sha256").isNull(), F.lit("new"))
        .when(F.col("stored_sha256") != F.col("incoming_sha256"), F.lit("modified"))
        .otherwise(F.lit("unchanged"))
    )
    return out.select("target_path", "request_id", "stored_sha256", "incoming_sha256", status.alias("status"),
                      "submitted_at", "size")


def latest_incoming(validated: DataFrame) -> DataFrame:
    """The latest valid add request per target path (then the highest request id)."""
    valid = validated.where((F.col("action") == "add") & F.col("reject_reason").isNull())
    latest = valid.groupBy("target_path").agg(
        F.max(F.struct("submitted_at", "request_id")).alias("_last")
    ).select("target_path", F.col("_last.request_id").alias("request_id"))
    return valid.join(latest, ["target_path", "request_id"]).select(
        "target_path", "request_id", "submitted_at", "incoming_sha256", "size")


def replace_changed_files(changes: DataFrame, listing: DataFrame) -> DataFrame:
    """The listing after an upsert: new and modified files replaced, everything else kept."""
    touched = changes.where(F.col("status").isin("new", "modified"))
    kept = listing.join(touched.select(F.col("target_path").alias("path")), "path", "left_anti").select(
        "path", as_instant("modification_time").alias("modification_time"), F.col("length").alias("size"),
        content_digest("content").alias("sha256"), F.lit("stored").alias("source"),
    )
    new = touched.select(
        F.col("target_path").alias("path"), as_instant("submitted_at").alias("modification_time"),
        "size", F.col("incoming_sha256").alias("sha256"), F.lit("incoming").alias("source"),
    )
    return kept.unionByName(new)


def duplicate_file_contents(listing: DataFrame) -> DataFrame:
    """Groups of two or more paths holding the same non-empty bytes.

    Bytes are reduced to (SHA-256, length) on the executors, so the shuffle
    carries 40 bytes per file instead of the file.
    """
    files = listing.where(F.octet_length("content") > 0).select(
        "path", content_digest("content").alias("sha256"), F.octet_length("content").cast("long").alias("size")
    )
    return (
        files.groupBy("sha256", "size")
        .agg(F.count("*").alias("n_paths"), F.countDistinct(path_part("path", 2)).alias("n_cities"),
             F.min("path").alias("first_path"))
        .where(F.col("n_paths") >= 2)
        .select("sha256", "n_paths", "n_cities", "first_path", "size")
    )


def report_banners(sheet_rows: DataFrame) -> DataFrame:
    """Banner line of every workbook with the fiscal year and BS period it states."""
    paths = sheet_rows.select("path").distinct()
    row4 = sheet_rows.where(F.col("row_no") == 4).groupBy("path").agg(
        F.max(F.try_element_at("cells", F.lit(1))).alias("banner"))
    banners = paths.join(row4, "path", "left")
    start, end = banner_period("banner")
    return banners.select("path", "banner", banner_fiscal_year("banner").alias("fiscal_year"),
                          start.alias("period_start"), end.alias("period_end"))


def check_sheet_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Each report workbook against its layout: header row, width and header names."""
    topic = path_part("path", 3)
    rows = sheet_rows.where(topic.isin(*REPORT_TOPICS))
    rows = rows.withColumn("topic", topic)
    header_row = F.when(F.col("topic") == "local_activities", F.lit(5)).otherwise(F.lit(6))
    expected = F.when(F.col("topic") == "local_activities", F.lit(6)).otherwise(F.lit(13))
    rows = rows.withColumn("header_row", header_row).withColumn("expected_width", expected)
    body = F.col("row_no") > F.col("header_row")
    counts = rows.groupBy("path", "topic", "header_row", "expected_width").agg(
        F.count_if(body).alias("n_body_rows"),
        F.count_if(body & (F.size("cells") != F.col("expected_width"))).alias("n_bad_width"),
    )
    headers = rows.where(F.col("row_no") == F.col("header_row")).groupBy("path").agg(
        F.max("cells").alias("_header"))
    agg = counts.join(headers, "path", "left")
    expected_header = F.when(
        F.col("topic") == "budget_expense", F.array(*[F.lit(h) for h in LAYOUTS["budget_expense"].nepali])
    ).when(
        F.col("topic") == "quadrimester_expense", F.array(*[F.lit(h) for h in LAYOUTS["quadrimester_expense"].nepali])
    ).otherwise(F.array(*[F.lit(h) for h in LAYOUTS["local_activities"].nepali]))
    matches = F.coalesce(F.col("_header") == expected_header, F.lit(False))
    width = F.size("_header")
    status = (
        F.when(F.col("_header").isNull(), F.lit("no_header"))
        .when(width != F.col("expected_width"), F.lit("bad_width"))
        .when(~matches, F.lit("bad_header"))
        .otherwise(F.lit("ok"))
    )
    return agg.select(
        "path", "topic", F.col("header_row").cast("int"), F.when(F.col("_header").isNotNull(), width).cast("int")
        .alias("header_width"), F.col("expected_width").cast("int"), matches.alias("header_matches"),
        "n_body_rows", "n_bad_width", status.alias("status"),
    )


def amount_parse_rejects(sheet_rows: DataFrame) -> DataFrame:
    """Every body amount cell of the report layouts that holds text but no number.

    All workbooks count, chosen for their partition or not.
    """
    topic = path_part("path", 3)
    rows = sheet_rows.where(topic.isin(*REPORT_TOPICS)).withColumn("topic", topic)
    activities = F.col("topic") == "local_activities"
    header_row = F.when(activities, F.lit(5)).otherwise(F.lit(6))
    rows = rows.where(F.col("row_no") > header_row)
    cells = rows.select("path", "row_no", "topic", F.posexplode("cells").alias("pos", "text"))
    cells = cells.withColumn("column", (F.col("pos") + 1).cast("int"))
    in_range = F.when(activities, F.col("column").between(3, 6)).otherwise(F.col("column").between(4, 13))
    cells = cells.where(in_range & ~is_blank("text"))
    reduced = F.when(F.col("topic") == "quadrimester_expense", amount_text("text", drop_brackets=True)) \
        .otherwise(amount_text("text"))
    return cells.where(~reduced.rlike(PLAIN_DECIMAL)).select("path", "row_no", "column", "text")


def report_partitions(paths: DataFrame) -> DataFrame:
    """(city, topic, period) of report paths: the second to fourth path parts."""
    return paths.select(
        "path", path_part("path", 2).alias("city"), path_part("path", 3).alias("topic"),
        path_part("path", 4).alias("period"),
    ).where(F.col("topic").isin(*REPORT_TOPICS))


def workbook_paths(sheet_rows: DataFrame) -> DataFrame:
    """Distinct decoded workbook paths ending ``.xlsx``."""
    return sheet_rows.select("path").where(F.col("path").endswith(".xlsx")).distinct()


def pending_partitions(sheet_rows: DataFrame, envelopes: DataFrame, listing: DataFrame) -> DataFrame:
    """Report partitions with a landed workbook but no cleaned JSON yet."""
    raw = report_partitions(workbook_paths(sheet_rows))
    cleaned_paths = envelopes.select("path").unionByName(listing.select("path")).where(
        F.col("path").endswith("/data.json")
    )
    cleaned = report_partitions(cleaned_paths).select("city", "topic", "period").distinct()
    return (
        raw.join(cleaned, ["city", "topic", "period"], "left_anti")
        .groupBy("city", "topic", "period").agg(F.count("*").alias("n_workbooks"))
    )


def pick_source_files(sheet_rows: DataFrame, listing_times: DataFrame) -> DataFrame:
    """The workbook chosen for each report partition, and how many candidates it had."""
    rows = sheet_rows.where(path_part("path", 3).isin(*REPORT_TOPICS) & F.col("path").endswith(".xlsx"))
    row4 = rows.where(F.col("row_no") == 4).groupBy("path").agg(
        F.max(F.try_element_at("cells", F.lit(1))).alias("banner"))
    banners = rows.select("path").distinct().join(row4, "path", "left")
    parts = banners.select("path", "banner", path_part("path", 2).alias("city"), path_part("path", 3).alias("topic"),
                           path_part("path", 4).alias("period"))
    fiscal_year = F.when(F.col("topic") == "budget_expense", devanagari_fiscal_year("banner")) \
        .otherwise(F.col("period"))
    cands = parts.withColumn("fiscal_year", fiscal_year).join(listing_times, "path", "left")
    keys = ["city", "topic", "period", "fiscal_year"]
    per_partition = Window.partitionBy(*keys)
    newest_first = per_partition.orderBy(F.col("modification_time").desc_nulls_last(), F.col("path"))
    return (
        cands.withColumn("_rank", F.row_number().over(newest_first))
        .withColumn("n_candidates", F.count("*").over(per_partition))
        .where(F.col("_rank") == 1)
        .select(*keys, F.col("path").alias("chosen_path"), "n_candidates")
    )


def identical_reports_across_cities(sheet_rows: DataFrame) -> DataFrame:
    """Pairs of workbooks under different cities whose row sets are equal.

    Each workbook gets a fingerprint of 256 bits, the sum of its rows' SHA-256
    digests in four parts, from one aggregate.  Rows are never compared pair by pair.
    """
    digest = F.sha2(F.to_json(F.struct("row_no", "cells"), {"ignoreNullFields": "false"}), 256)
    parts = [F.sum(F.conv(F.substring("digest", 16 * i + 1, 16), 16, 10).cast("decimal(38,0)")).alias(f"s{i}")
             for i in range(4)]
    prints = sheet_rows.select("path", digest.alias("digest")).groupBy("path").agg(F.count("*").alias("n_rows"), *parts)
    a, b = (prints.withColumnRenamed("path", f"path_{x}").withColumn(f"city_{x}", path_part(f"path_{x}", 2)) for x in "ab")
    return a.join(b, ["n_rows", "s0", "s1", "s2", "s3"]).where("path_a < path_b and city_a != city_b").select(
        "path_a", "path_b", "city_a", "city_b", "n_rows")
