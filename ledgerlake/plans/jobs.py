"""Jobs that keep the clean tables and the landing table.

Both are append-only.  A run writes its rows into a folder of its own and then,
as the last step, a small index that makes them count; a run that breaks off
leaves rows that no reader sees.  Readers take the latest entry of each key.  So
a report whose new workbook is rejected becomes empty, a run over unchanged
input writes nothing, and no job ever deletes a file.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.columns import REPORT_TOPICS, path_part, squash_whitespace
from ledgerlake.operators import catalog, deliveries, ingest, labels
from ledgerlake.operators.deliveries import Deliveries
from ledgerlake.operators.layouts import LAYOUTS
from ledgerlake.operators.reports import ACTIVITY, BUDGET_SUBHEADING, CATEGORY, EXPENSE_TITLE, localize_headers
from ledgerlake.session import run_folder
from ledgerlake.sources.tables import SubsetTables, Tables, as_instant, exists, stored

LABEL_DOMAINS = {"budget_expense": BUDGET_SUBHEADING, "quadrimester_expense": EXPENSE_TITLE, "local_activities": ACTIVITY}
REPORT = ["city", "fiscal_year", "month"]
WORKBOOKS_SCHEMA = ("city string, fiscal_year string, month string, period string, path string, "
                    "modification_time timestamp, reject_reason string, run string")
REJECTS_SCHEMA = "path string, row_no int, column int, text string, reason string, run string"


def same(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    """Join condition: all ``keys`` are equal, nulls among them."""
    return reduce(Column.__and__, [a[k].eqNullSafe(b[k]) for k in keys])


def next_run(index: DataFrame) -> str:
    """A name for a run, after all earlier ones by text order and never used before."""
    last = index.agg(F.max("run")).first()[0]
    return f"{int(last.split('-')[0]) + 1 if last else 0:08d}-{uuid.uuid4().hex}"


def append_run(df: DataFrame, path: str, run: str, partitions: list[str] | None = None) -> None:
    """Write one run's rows.  Spark sizes the tasks, so one large partition gets several files."""
    out = df.drop("run").hint("rebalance", *[F.col(c) for c in partitions or []])
    out.write.partitionBy(*partitions or []).parquet(f"{path}/run={run}")


def read_runs(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """All runs below ``path``; empty before the first one."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def record(rows: DataFrame, path: str) -> None:
    """Append those of ``rows`` that the table at ``path`` doesn't hold yet; a rerun over the same input adds none."""
    known = read_runs(rows.sparkSession, path, T.StructType([*rows.schema.fields, T.StructField("run", T.StringType())]))
    fresh = stored(rows.join(known, same(rows, known, rows.columns), "left_anti"), "records")
    if not fresh.isEmpty():
        append_run(fresh, path, next_run(known))


def read_workbook_index(spark: SparkSession, out_root: str, topic: str) -> DataFrame:
    """The workbook behind each cleaned report, as of its latest run; null ``path`` if it is gone."""
    every = read_runs(spark, f"{out_root}/{topic}/workbooks", WORKBOOKS_SCHEMA)
    rest = [c for c in every.columns if c not in REPORT and c != "run"]
    last = every.groupBy(*REPORT).agg(F.max(F.struct("run", *rest)).alias("last"))
    return last.select(*REPORT, "last.*")


def write_clean_table(tables, topic: str, out_root: str, complete: bool = True) -> None:
    """Clean the workbooks of one layout that the clean table does not reflect yet.

    A workbook is cleaned if its report has none so far, another one, or one of
    another modification time.  ``tables`` hold all workbooks there are or, without
    ``complete``, all of some folders.  Reports that have none left there become empty,
    such as the one that a workbook belonged to before its fiscal year was corrected.
    """
    spark = tables.municipalities.sparkSession
    table = f"{out_root}/{topic}"
    chosen = stored(ingest.chosen_workbooks(tables, LAYOUTS[topic]), "chosen-workbooks")
    known = read_workbook_index(spark, out_root, topic)
    changed = chosen.join(known, same(chosen, known, [*REPORT, "path", "modification_time"]), "left_anti")
    index = changed.select(*REPORT, "period", "path", "modification_time", "reject_reason")
    held = known.where("path is not null")
    if not complete:
        folders = tables.file_times().where(path_part("path", 3) == topic).select(
            path_part("path", 2).alias("city"), path_part("path", 4).alias("period")).distinct()
        held = held.join(folders, ["city", "period"], "left_semi").select(*known.columns)
    gone = held.join(chosen, same(held, chosen, REPORT), "left_anti")
    index = index.unionByName(gone.select(*REPORT, "period", F.lit(None).cast("string").alias("path"),
                                          F.lit(None).cast("timestamp").alias("modification_time"),
                                          F.lit("no_workbook").alias("reject_reason")))
    index = stored(index, "changed-workbooks")
    if index.isEmpty():
        return
    run = next_run(known)
    cleaned = ingest.ingest(tables, topic, stored(changed, "workbooks-to-clean"))
    append_run(cleaned.rows, f"{table}/rows", run, [c for c in ("fiscal_year", "month") if c in cleaned.rows.columns])
    append_run(cleaned.rejects, f"{table}/rejects", run)
    append_run(index, f"{table}/workbooks", run)


def read_clean_table(spark: SparkSession, out_root: str, topic: str) -> DataFrame:
    """The rows of one clean table.  Filters on fiscal year and month skip the files of other periods."""
    schema = _clean_schema(topic)
    rows = read_runs(spark, f"{out_root}/{topic}/rows", f"{schema}, run string")
    current = read_workbook_index(spark, out_root, topic).select("run", "path")
    # Reading moves partition columns to the end.
    return rows.join(current, ["run", "path"], "left_semi").select(*[c.split()[0] for c in schema.split(", ")])


def read_rejects(spark: SparkSession, out_root: str, topic: str) -> DataFrame:
    """The rejected workbooks and cells behind the current state of one clean table."""
    current = read_workbook_index(spark, out_root, topic).select("run", "path")
    return read_runs(spark, f"{out_root}/{topic}/rejects", REJECTS_SCHEMA).join(
        current, ["run", "path"], "left_semi").drop("run")


def _clean_schema(topic: str) -> str:
    layout = LAYOUTS[topic]
    cols = ["city string", "fiscal_year string", "row_no int", "path string"]
    if topic == "budget_expense":
        cols.insert(2, "month string")
    cols += [f"{c} {layout.amounts.get(c, 'string')}" for c in layout.columns]
    if topic == "local_activities":
        cols.append("category string")
    return ", ".join([*cols, "is_total boolean", "banner string"])


def clean_table(spark: SparkSession, base: str, topic: str, out_root: str | None = None) -> DataFrame:
    """Bring one clean table up to date with the landed workbooks, and read it.

    Without ``out_root`` the table is built anew below the checkpoint folder.
    """
    out = out_root or run_folder(spark, "clean_tables")
    write_clean_table(Tables(spark, base), topic, out)
    return read_clean_table(spark, out, topic)


def ingest_budget_expense(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Monthly budget-expense workbooks as one typed table, partitioned by fiscal year and month."""
    return clean_table(spark, base, "budget_expense", out_root)


def ingest_quadrimester_expense(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Four-month expense workbooks as one typed table, partitioned by fiscal year."""
    return clean_table(spark, base, "quadrimester_expense", out_root)


def ingest_local_activities(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Activity workbooks with derived categories as one typed table, partitioned by fiscal year."""
    return clean_table(spark, base, "local_activities", out_root)


def ingest_delivered_workbooks(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Clean delivered ``.xlsx`` files, and clean a report again when its workbook's bytes change.

    Deliveries that can't be decoded are recorded once in the table ``quarantine``.
    Returns the rows of all three clean tables with their label, budget and spending.
    """
    out = out_root or run_folder(spark, "delivered")
    t = Tables(spark, base)
    found = Deliveries(t.delivered_files, t.municipalities)
    known = read_runs(spark, f"{out}/quarantine", "delivery_id long, path string, reason string, run string")
    fresh = stored(found.quarantine.join(known, "delivery_id", "left_anti"), "quarantined")
    if not fresh.isEmpty():
        append_run(fresh, f"{out}/quarantine", next_run(known))
    stacked = []
    for topic in REPORT_TOPICS:
        write_clean_table(found, topic, out)
        rows, layout = read_clean_table(spark, out, topic), LAYOUTS[topic]
        month = F.col("month") if "month" in rows.columns else F.lit(None).cast("string")
        total = "" if topic == "local_activities" else "_total"
        stacked.append(rows.select(
            F.lit(topic).alias("topic"), "city", "fiscal_year", month.alias("month"), "row_no", "path", "serial",
            F.col(layout.label_column).alias("label"),
            F.col("budget_total" if total else "allocation").alias("budget"), F.col(f"spent{total}").alias("spent"),
            "is_total"))
    return reduce(DataFrame.unionByName, stacked)


def ingest_health_employees(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Health staff lists as one typed table of posts, partitioned by fiscal year."""
    return clean_table(spark, base, "health_employee_details", out_root)


def amount_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Every amount that a municipality changed by delivering a report's workbook again."""
    t = Tables(spark, base)
    return deliveries.amount_revisions(Deliveries(t.delivered_files, t.municipalities))


def publish_english_reports(spark: SparkSession, base: str, clean_root: str | None = None,
                            out_root: str | None = None) -> DataFrame:
    """Write one table per topic with English headings and labels, and return all rows in common columns.

    Rows come from the clean tables below ``clean_root``; without it these are brought up to
    date first.  ``out_root`` is a new folder for this publication.  Labels match
    the glossary whatever their city prefix and spacing, and stay as they are on a miss.
    """
    t = Tables(spark, base)
    if clean_root is None:
        clean_root = run_folder(spark, "clean_tables")
        for topic in REPORT_TOPICS:
            write_clean_table(t, topic, clean_root)
    out = out_root or run_folder(spark, "english_reports")
    published = []
    for topic in REPORT_TOPICS:
        layout, yearly = LAYOUTS[topic], topic != "budget_expense"
        label, activities = layout.label_column, topic == "local_activities"
        rows = read_clean_table(spark, clean_root, topic).withColumn(label, F.coalesce(label, F.lit("")))
        rows, translated = labels.translate_rows(rows, label, LABEL_DOMAINS[topic], t.glossary, t.municipalities)
        rows = rows.withColumn("translated", translated)
        missed = squash_whitespace(label) if activities else F.col(label)
        if activities:
            rows, _ = labels.translate_rows(rows, "category", CATEGORY, t.glossary, t.municipalities)
            rows = rows.withColumn("category", F.coalesce("_category", "category")).drop("_category")
        rows = rows.withColumn(label, F.coalesce(F.col(f"_{label}"), missed)).drop(f"_{label}")
        localize_headers(rows, layout, "en").write.parquet(f"{out}/{topic}")
        stored_rows = spark.read.schema(localize_headers(rows, layout, "en").schema).parquet(f"{out}/{topic}").toDF(*rows.columns)
        total = "" if activities else "_total"
        published.append(stored_rows.select(
            F.lit(topic).alias("topic"), "city", "fiscal_year",
            (F.lit(None).cast("string") if yearly else F.col("month")).alias("month"), "row_no",
            F.col(label).alias("label"), "translated",
            (F.col("category") if activities else F.lit(None).cast("string")).alias("category"),
            F.col("budget_total" if total else "allocation").alias("budget"), F.col(f"spent{total}").alias("spent"),
            F.col(f"balance{total}").alias("balance"), "is_total"))
    return reduce(DataFrame.unionByName, published)


def refresh_pending_reports(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Clean only the report folders that have a workbook but no cleaned output yet.

    Returns one row per refreshed report: topic, city, period, fiscal year, the
    number of rows written and whether its workbook was rejected.  A second run
    over the same input writes nothing and returns the same.
    """
    out = out_root or run_folder(spark, "clean_tables")
    full = Tables(spark, base)
    pending = stored(catalog.pending_partitions(full.sheet_rows, full.report_envelopes,
                                                full.landed_files.select("path")).select("city", "topic", "period"),
                     "pending-reports")
    files = full.file_times().withColumns(
        {"city": path_part("path", 2), "topic": path_part("path", 3), "period": path_part("path", 4)}
    ).join(pending, ["city", "topic", "period"], "left_semi")
    subset = SubsetTables(full, files)
    results = []
    for topic in REPORT_TOPICS:
        write_clean_table(subset, topic, out, complete=False)
        counts = read_clean_table(spark, out, topic).groupBy("path").agg(F.count("*").alias("n_rows"))
        index = read_workbook_index(spark, out, topic).join(
            pending.where(F.col("topic") == topic), ["city", "period"], "left_semi")
        results.append(index.join(counts, "path", "left").select(
            F.lit(topic).alias("topic"), "city", "period", "fiscal_year",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.col("reject_reason").isNotNull().alias("rejected")))
    return reduce(DataFrame.unionByName, results)


def write_clean_tables(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """Bring all three clean tables up to date; returns the rows that each one holds."""
    return reduce(DataFrame.unionByName, [
        clean_table(spark, base, topic, out_root).agg(F.count("*").alias("n_rows")).select(
            F.lit(topic).alias("topic"), "n_rows")
        for topic in REPORT_TOPICS])


# ------------------------------------------------------------------ landing table

CHANGES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary, run string"


def read_landing(spark: SparkSession, base: str, changes: str) -> DataFrame:
    """The landed files with all recorded changes applied: ``path, modification_time, length, content, source``.

    ``changes`` is the folder to which the jobs below append.  The latest change to
    a path counts, and one without a length is a deletion.  A folder whose files
    are all deleted has no rows left.
    """
    every = read_runs(spark, changes, CHANGES_SCHEMA)
    # Versions are told apart without their bytes.
    last = every.groupBy("path").agg(F.max("run").alias("run"))
    changed = every.join(last, ["path", "run"], "left_semi").where("length is not null")
    landed = Tables(spark, base).landed_files.join(last, "path", "left_anti")
    return landed.select("path", as_instant("modification_time").alias("modification_time"), "length", "content",
                         F.lit("stored").alias("source")).unionByName(
        changed.drop("run").withColumn("source", F.lit("incoming")))


def _record(spark: SparkSession, changes: str, files: DataFrame) -> None:
    """Append changed files, unless there are none."""
    files = stored(files, "landing-changes")
    if not files.isEmpty():
        append_run(files, changes, next_run(read_runs(spark, changes, CHANGES_SCHEMA)))


def _validated(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return catalog.validate_upload_keys(t.upload_requests, t.municipalities)


def _with_bytes(spark: SparkSession, base: str, files: DataFrame) -> DataFrame:
    """Uploaded files with their bytes, which are read for these ``path, request_id, submitted_at`` alone."""
    uploads = Tables(spark, base).upload_requests.select("request_id", "content").join(
        files.select("request_id"), "request_id", "left_semi").dropDuplicates(["request_id"])
    return files.join(uploads, "request_id").select(
        "path", as_instant("submitted_at").alias("modification_time"),
        F.octet_length("content").cast("long").alias("length"), "content")


def add_uploaded_files(spark: SparkSession, base: str, changes: str | None = None) -> DataFrame:
    """Add uploaded files to the landing table where their path is free; returns each request's outcome."""
    changes = changes or run_folder(spark, "landing")
    result, added = catalog.add_uploaded_files(_validated(spark, base), read_landing(spark, base, changes))
    result, added = stored(result, "add-outcomes"), stored(added, "added-files")
    _record(spark, changes, _with_bytes(spark, base, added))
    return result


def remove_datasets(spark: SparkSession, base: str, changes: str | None = None) -> DataFrame:
    """Delete requested files from the landing table; returns each request's outcome."""
    changes = changes or run_folder(spark, "landing")
    result, deleted = catalog.remove_datasets(_validated(spark, base), read_landing(spark, base, changes))
    result = stored(result, "remove-outcomes")
    _record(spark, changes, deleted.select("path", F.lit(None).cast("timestamp").alias("modification_time"),
                                           F.lit(None).cast("long").alias("length"),
                                           F.lit(None).cast("binary").alias("content")))
    return result


def replace_changed_files(spark: SparkSession, base: str, changes: str | None = None) -> DataFrame:
    """Write new and modified uploads into the landing table; returns its files with their digests."""
    changes = changes or run_folder(spark, "landing")
    found = catalog.detect_file_changes(_validated(spark, base), read_landing(spark, base, changes))
    touched = found.where(F.col("status").isin("new", "modified")).select(
        F.col("target_path").alias("path"), "request_id", "submitted_at")
    _record(spark, changes, _with_bytes(spark, base, stored(touched, "touched-files")))
    return read_landing(spark, base, changes).select(
        "path", "modification_time", F.col("length").alias("size"), F.sha2("content", 256).alias("sha256"), "source")
