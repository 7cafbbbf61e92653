"""One store of cleaned reports, whether they come from cached envelopes or from workbooks.

There is one table per topic.  As with the clean tables, a run appends the reports
that are new or changed and then an index entry for each, which makes them count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.columns import BS_MONTHS, REPORT_TOPICS, devanagari_fiscal_year, parse_amount, path_part
from ledgerlake.operators import ingest, requests
from ledgerlake.operators.layouts import CATEGORY_NEPALI, LAYOUTS, Layout
from ledgerlake.plans.jobs import REPORT, append_run, next_run, read_runs, record, same
from ledgerlake.plans.queries import harvest_manifest
from ledgerlake.session import run_folder
from ledgerlake.sources.envelopes import NUMERIC_VARIANT, parse_envelopes
from ledgerlake.sources.tables import Tables, stored

INDEX_SCHEMA = "city string, fiscal_year string, month string, n_rows bigint, digest decimal(38,0), run string"


def _field(name: str) -> tuple[Column, Column]:
    """The text of one field of a record, and its number if it is one."""
    value = F.try_element_at("fields", F.lit(name))
    return F.try_variant_get(value, "$", "string"), F.when(
        F.schema_of_variant(value).rlike(NUMERIC_VARIANT), F.try_variant_get(value, "$", "decimal(38,6)"))


def envelope_rows(parsed: DataFrame, layout: Layout) -> DataFrame:
    """The records of one topic's envelopes, with the columns of its clean table.

    Texts stay as written.  Amounts are JSON numbers, or texts read as in a workbook.
    """
    period = path_part("path", 4)
    here = parsed.where((F.size(F.split("path", "/")) == 5) & F.col("path").startswith("landing/")
                        & F.col("path").endswith("/data.json") & (path_part("path", 3) == layout.topic)
                        & (period.rlike(ingest.FISCAL_YEAR_FOLDER) if layout.yearly else period.isin(*BS_MONTHS)))
    rows = here.select("path", "banner", F.posexplode("records").alias("pos", "record")).withColumn(
        "fields", F.try_variant_get("record", "$", "map<string, variant>"))
    names, cols = layout.nepali_names(), []
    for c in layout.columns:
        text, number = _field(names[c])
        if c in layout.amounts:
            scale = layout.amounts[c]
            text = F.coalesce(number.try_cast(scale), parse_amount(text, scale, layout.drop_brackets))
        cols.append(text.alias(c))
    if layout.topic == "local_activities":
        cols.append(_field(CATEGORY_NEPALI)[0].alias("category"))
    year = period if layout.yearly else devanagari_fiscal_year("banner")
    return rows.select(
        path_part("path", 2).alias("city"), year.alias("fiscal_year"),
        (F.lit(None).cast("string") if layout.yearly else period).alias("month"),
        (F.col("pos") + 1).cast("int").alias("row_no"), F.lit("envelope").alias("source"), "path", *cols, "banner",
    ).withColumn("is_total", F.coalesce(F.col("serial") == layout.total_marker, F.lit(False)))


def _index(spark: SparkSession, table: str) -> DataFrame:
    """The latest entry of every report."""
    last = read_runs(spark, f"{table}/reports", INDEX_SCHEMA).groupBy(*REPORT).agg(
        F.max(F.struct("run", "n_rows", "digest")).alias("last"))
    return last.select(*REPORT, "last.*")


def _store(rows: DataFrame, table: str) -> None:
    """Bring one table up to date with ``rows``, all the reports there are."""
    spark = rows.sparkSession
    found = rows.groupBy(*REPORT).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest"))
    known = _index(spark, table)
    changed = found.join(known, same(found, known, [*REPORT, "n_rows", "digest"]), "left_anti")
    gone = known.where("n_rows > 0").drop("run")
    gone = gone.join(found, same(gone, found, REPORT), "left_anti").select(
        *REPORT, F.lit(0).cast("long").alias("n_rows"), F.lit(None).cast("decimal(38,0)").alias("digest"))
    changed = stored(changed.unionByName(gone), "changed-reports")
    if changed.isEmpty():
        return
    run = next_run(known)
    append_run(rows.join(changed, same(rows, changed, REPORT), "left_semi"), f"{table}/rows", run, ["fiscal_year"])
    append_run(changed, f"{table}/reports", run)


def _read(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    rows = read_runs(spark, f"{table}/rows", T.StructType([*schema.fields, T.StructField("run", T.StringType())]))
    current = _index(spark, table)
    return rows.join(current, same(rows, current, [*REPORT, "run"]), "left_semi").select(*schema.names)


def consolidate_reports(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Bring every cleaned report into one table per topic below ``out_root``, and return their common columns.

    A report whose envelope has records comes from there alone, any other from its
    workbook.  Envelopes that can't be read are recorded once in ``quarantine``, with the
    reason.  A rerun over the same input writes nothing; a report that is gone has no rows left.
    """
    out = out_root or run_folder(spark, "consolidated_reports")
    t = Tables(spark, base)
    parsed = stored(parse_envelopes(t.report_envelopes), "parsed-envelopes")
    record(parsed.where("records is null").select("path", F.lit("unparsable").alias("reason")), f"{out}/quarantine")
    shown = []
    for topic in REPORT_TOPICS:
        layout, total = LAYOUTS[topic], "" if topic == "local_activities" else "_total"
        cached = stored(envelope_rows(parsed, layout), "envelope-rows")
        cleaned = ingest.ingest(t, topic).rows.withColumn("source", F.lit("workbook"))
        if layout.yearly:
            cleaned = cleaned.withColumn("month", F.lit(None).cast("string"))
        reports = cached.select(*REPORT).distinct()
        rows = stored(cached.unionByName(cleaned.join(reports, same(cleaned, reports, REPORT), "left_anti")), "reports")
        _store(rows, f"{out}/{topic}")
        shown.append(_read(spark, f"{out}/{topic}", rows.schema).select(
            F.lit(topic).alias("topic"), *REPORT, "row_no", "source", "serial",
            F.coalesce(layout.label_column, F.lit("")).alias("label"),
            F.col("budget_total" if total else "allocation").alias("budget"), F.col(f"spent{total}").alias("spent"),
            F.col(f"balance{total}").alias("balance"), "is_total"))
    return reduce(DataFrame.unionByName, shown)


def unmet_report_requests(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Reports that API users ask for but the store lacks, by demand, with the portal file that would fill the gap."""
    return requests.unmet_requests(Tables(spark, base).api_requests, consolidate_reports(spark, base, out_root),
                                   harvest_manifest(spark, base))
