"""Ready-to-run jobs: each takes a session and the folder holding the landed
tables, and returns the job's result as a DataFrame.

These are the entry points a data team schedules.  They wire table readers
to operators with the defaults the reports are usually asked for; every
parameter can be overridden by keyword.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import BS_MONTHS, REPORT_TOPICS
from ledgerlake.operators import (
    analytics, catalog, checks, forecast, harvest, ingest, over_time, peers, reports, requests, throttle,
)
from ledgerlake.plans.jobs import read_clean_table, record
from ledgerlake.sources.tables import Tables, stored
from ledgerlake.session import run_folder

# ------------------------------------------------------------------ helpers


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _clean(spark: SparkSession, base: str, topic: str, clean_root: str | None = None) -> DataFrame:
    """Clean rows of one layout: from the clean tables below ``clean_root``, else from the landed workbooks."""
    if clean_root is not None:
        return read_clean_table(spark, clean_root, topic)
    return ingest.ingest(_t(spark, base), topic).rows


def _validated(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return catalog.validate_upload_keys(t.upload_requests, t.municipalities)


# ------------------------------------------------------------------ catalog


def file_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every landed file three folders down, with its keys, type, time and size."""
    return catalog.file_catalog(_t(spark, base).landed_files.select("path", "modification_time", "length"))


def content_digests(spark: SparkSession, base: str) -> DataFrame:
    """SHA-256 of every landed file."""
    return catalog.content_digests(_t(spark, base).landed_files)


def validate_upload_keys(spark: SparkSession, base: str) -> DataFrame:
    """First broken partition-key rule of each upload or delete request."""
    t = _t(spark, base)
    return catalog.validate_upload_keys(t.upload_requests.drop("content"), t.municipalities).select("request_id", "action", "reject_reason", "target_path")


def detect_file_changes(spark: SparkSession, base: str) -> DataFrame:
    """New, modified or unchanged per target path of the incoming uploads."""
    return catalog.detect_file_changes(_validated(spark, base), _t(spark, base).landed_files).select(
        "target_path", "request_id", "stored_sha256", "incoming_sha256", "status")


def pick_source_files(spark: SparkSession, base: str) -> DataFrame:
    """The workbook chosen for each report partition and its candidate count."""
    t = _t(spark, base)
    return catalog.pick_source_files(t.sheet_rows, t.file_times())


def duplicate_file_contents(spark: SparkSession, base: str) -> DataFrame:
    """Identical bytes stored under more than one landing path."""
    return catalog.duplicate_file_contents(_t(spark, base).landed_files)


def report_banners(spark: SparkSession, base: str) -> DataFrame:
    """Each workbook's banner line with the fiscal year and BS period it states."""
    return catalog.report_banners(_t(spark, base).sheet_rows)


def check_sheet_layouts(spark: SparkSession, base: str) -> DataFrame:
    """Each report workbook checked against its layout."""
    return catalog.check_sheet_layouts(_t(spark, base).sheet_rows)


def amount_parse_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Body amount cells that hold text but no number."""
    return catalog.amount_parse_rejects(_t(spark, base).sheet_rows)


def pending_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Report partitions with a workbook but no cleaned JSON yet."""
    t = _t(spark, base)
    return catalog.pending_partitions(t.sheet_rows, t.report_envelopes, t.landed_files.select("path"))


def identical_reports_across_cities(spark: SparkSession, base: str) -> DataFrame:
    """Workbooks published unchanged under two different cities."""
    return catalog.identical_reports_across_cities(_t(spark, base).sheet_rows)


# ------------------------------------------------------------------ ingest


# ------------------------------------------------------------------ reports


def budget_expense_report(spark: SparkSession, base: str, selector: Sequence[str] = ("total",),
                          cities: Sequence[str] | None = None, months: Sequence[str] | None = None,
                          lang: str = "en",
                          clean_root: str | None = None) -> DataFrame:
    """Monthly budget and spending across cities, by selector, optionally in English."""
    t = _t(spark, base)
    return reports.budget_expense_report(_clean(spark, base, "budget_expense", clean_root), t.glossary, selector,
                                         cities, months, lang)


def quadrimester_expense_report(spark: SparkSession, base: str, selector: Sequence[str] = ("all",),
                                cities: Sequence[str] | None = None, years: Sequence[str] | None = None,
                                lang: str = "en",
                                clean_root: str | None = None) -> DataFrame:
    """Four-month expense heads by city and year, by selector, optionally in English."""
    t = _t(spark, base)
    return reports.quadrimester_expense_report(_clean(spark, base, "quadrimester_expense", clean_root), t.glossary,
                                               selector, cities, years, lang)


def local_activities_report(spark: SparkSession, base: str, selector: Sequence[str] = ("all",),
                            activities: Sequence[str] | None = None, cities: Sequence[str] | None = None,
                            years: Sequence[str] | None = None, lang: str = "en",
                            clean_root: str | None = None) -> DataFrame:
    """Activities by category, city and year, optionally in English."""
    t = _t(spark, base)
    return reports.local_activities_report(_clean(spark, base, "local_activities", clean_root), t.glossary, selector,
                                           activities, cities, years, lang)


def quadrimester_terms(spark: SparkSession, base: str,
                       terms: Sequence[str] = ("first", "second", "third", "total"),
                       clean_root: str | None = None) -> DataFrame:
    """Four-month rows reshaped to one row per requested term."""
    return reports.quadrimester_terms(_clean(spark, base, "quadrimester_expense", clean_root), terms)


def _periods(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    be = _clean(spark, base, "budget_expense", clean_root).select(
        F.lit("budget_expense").alias("topic"), "city", F.col("month").alias("period"))
    qe = _clean(spark, base, "quadrimester_expense", clean_root).select(
        F.lit("quadrimester_expense").alias("topic"), "city", F.col("fiscal_year").alias("period"))
    la = _clean(spark, base, "local_activities", clean_root).select(
        F.lit("local_activities").alias("topic"), "city", F.col("fiscal_year").alias("period"))
    return be.unionByName(qe).unionByName(la)


def report_filter_options(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Periods on offer per city and topic, in calendar order."""
    return reports.report_filter_options(_periods(spark, base, clean_root=clean_root))


def multi_topic_reports(spark: SparkSession, base: str, topics: Sequence[str] | None = None,
                        cities: Sequence[str] | None = None, periods: Sequence[str] | None = None,
                        clean_root: str | None = None) -> DataFrame:
    """Status of every cell of a (topic, city, period) request grid."""
    from ledgerlake.operators.grid import multi_topic_reports as grid

    t = _t(spark, base)
    topics = list(topics) if topics is not None else [
        "budget_expense", "quadrimester_expense", "local_activities", "health_employee_details", "misc"]
    return grid(_periods(spark, base, clean_root=clean_root), t.municipalities, topics, cities, periods)


def lookup_balances(spark: SparkSession, base: str, city: str = "bhairavnagar", month: str = "asoj",
                    names: Sequence[str | None] = (None, "शिक्षा शाखा", "सडक शाखा"),
                    clean_root: str | None = None) -> DataFrame:
    """Monthly balances by subheading name; a null name finds the total row."""
    return reports.lookup_balances(_clean(spark, base, "budget_expense", clean_root), city, month, names)


def chart_series(spark: SparkSession, base: str,
                 columns: Sequence[str] = ("title", "first_spent", "second_spent", "third_spent",
                                           "fourth_spent"), clean_root: str | None = None) -> DataFrame:
    """Chart columns of the four-month detail rows; absent columns read as 0."""
    qe = _clean(spark, base, "quadrimester_expense", clean_root).where(~F.col("is_total"))
    return reports.chart_series(qe, columns)


def preview_rows(spark: SparkSession, base: str, n: int = 20, clean_root: str | None = None) -> DataFrame:
    """The first rows of the monthly report in a fixed order."""
    t = _t(spark, base)
    report = reports.budget_expense_report(_clean(spark, base, "budget_expense", clean_root), t.glossary, ["all"],
                                           lang="ne")
    return reports.preview_rows(report, n)


def order_as_requested(spark: SparkSession, base: str, cities: Sequence[str] | None = None,
                       months: Sequence[str] | None = None, clean_root: str | None = None) -> DataFrame:
    """Monthly totals numbered in the requested city and month order."""
    t = _t(spark, base)
    if months is None:
        months = list(reversed(BS_MONTHS))
    report = reports.budget_expense_report(_clean(spark, base, "budget_expense", clean_root), t.glossary, ["total"],
                                           lang="ne")
    return reports.order_as_requested(report, cities, months)


def scan_report_partitions(spark: SparkSession, base: str, cities: Sequence[str] | None = None,
                           months: Sequence[str] | None = None,
                           clean_root: str | None = None) -> DataFrame:
    """Clean monthly rows of the requested cities and months."""
    be = _clean(spark, base, "budget_expense", clean_root)
    months = list(BS_MONTHS) if months is None else months
    if cities is None:
        top = be.groupBy("city").count().orderBy(F.col("count").desc(), F.col("city")).limit(5)
        return reports.scan_report_partitions(be.join(top.select("city"), "city", "left_semi"), None,
                                              months)
    return reports.scan_report_partitions(be, cities, months)


def report_totals(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Stored total rows of all three layouts in one table."""
    return reports.report_totals(*[_clean(spark, base, topic, clean_root) for topic in REPORT_TOPICS])


# ------------------------------------------------------------------ analytics


def null_profile(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Null count per column of the clean monthly table."""
    return analytics.null_profile(_clean(spark, base, "budget_expense", clean_root))


def union_years_distinct(spark: SparkSession, base: str, city: str = "bhairavnagar",
                         clean_root: str | None = None) -> DataFrame:
    """Four-month rows of one city over all years, repeated rows collapsed within a year."""
    return analytics.union_years_distinct(_clean(spark, base, "quadrimester_expense", clean_root), city)


def compare_years_by_code(spark: SparkSession, base: str, year_a: str = "2079-80", year_b: str = "2080-81",
                          measure: str = "spent_total", clean_root: str | None = None) -> DataFrame:
    """One measure of four-month expense heads in two years, matched by code."""
    return analytics.compare_years_by_code(_clean(spark, base, "quadrimester_expense", clean_root), year_a, year_b, measure)


def compare_years_wide(spark: SparkSession, base: str, year_a: str = "2079-80",
                       year_b: str = "2080-81", clean_root: str | None = None) -> DataFrame:
    """Two years of four-month expense heads side by side."""
    return analytics.compare_years_wide(_clean(spark, base, "quadrimester_expense", clean_root), year_a, year_b)


def compare_years_title(spark: SparkSession, base: str, year_a: str = "2079-80", year_b: str = "2080-81",
                        title: str = "इन्धन", measure: str = "spent_total", clean_root: str | None = None) -> DataFrame:
    """The two-year comparison of one expense head chosen by its first-year title."""
    return analytics.compare_years_title(_clean(spark, base, "quadrimester_expense", clean_root), year_a, year_b, title,
                                         measure)


def monthly_spending_trend(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Monthly spending with its running total through the fiscal year."""
    return analytics.monthly_spending_trend(_clean(spark, base, "budget_expense", clean_root))


def budget_execution_ranking(spark: SparkSession, base: str, k: int = 10, clean_root: str | None = None) -> DataFrame:
    """Top cities per fiscal year by share of budget spent."""
    return analytics.budget_execution_ranking(_clean(spark, base, "quadrimester_expense", clean_root), k)


def total_row_reconciliation(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Stored monthly totals checked against their detail rows."""
    return analytics.total_row_reconciliation(_clean(spark, base, "budget_expense", clean_root))


def capital_spending_share(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Share of yearly spending that went to capital, per city."""
    return analytics.capital_spending_share(_clean(spark, base, "budget_expense", clean_root))


def approx_spending_quantiles(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of monthly spending per fiscal year."""
    return analytics.approx_spending_quantiles(_clean(spark, base, "budget_expense", clean_root))


def monthly_vs_quadrimester(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Yearly spending from monthly totals against the four-month report total, per city."""
    return analytics.monthly_vs_quadrimester(_clean(spark, base, "budget_expense", clean_root),
                                             _clean(spark, base, "quadrimester_expense", clean_root))


def activity_hierarchy(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Programs and sub-activities of the activity reports, with parents."""
    return analytics.activity_hierarchy(_clean(spark, base, "local_activities", clean_root))


def activity_category_summary(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Allocation and spending per activity category, programs only."""
    return analytics.activity_category_summary(_clean(spark, base, "local_activities", clean_root))


def top_activities_by_allocation(spark: SparkSession, base: str, k: int = 5,
                                 clean_root: str | None = None) -> DataFrame:
    """The largest programs by allocation per city and year."""
    return analytics.top_activities_by_allocation(_clean(spark, base, "local_activities", clean_root), k)


def expense_peer_comparison(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """How each city divides its yearly spending among expense heads, beside cities of its kind."""
    return analytics.expense_peer_comparison(_clean(spark, base, "quadrimester_expense", clean_root), _t(spark, base).municipalities)


def spending_profile_groups(spark: SparkSession, base: str, k: int = 8, clean_root: str | None = None) -> DataFrame:
    """Cities in ``k`` groups that divide their spending among expense heads alike."""
    return peers.profile_groups(peers.spending_profiles(_clean(spark, base, "quadrimester_expense", clean_root)), k)


def spending_forecast(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Each city's spending in every month of the latest fiscal year, as earlier years foretell it."""
    return forecast.spending_forecast(_clean(spark, base, "budget_expense", clean_root))


def missing_reports(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Reports that cities still owe for the fiscal years in which they published anything."""
    cleaned = []
    for topic in REPORT_TOPICS:
        rows = _clean(spark, base, topic, clean_root)
        month = F.col("month") if "month" in rows.columns else F.lit(None).cast("string")
        cleaned.append(rows.select(F.lit(topic).alias("topic"), "city", "fiscal_year", month.alias("month")).distinct())
    month = F.when(F.col("topic") == "budget_expense", F.col("period"))
    landed = pick_source_files(spark, base).withColumn("month", month)
    return analytics.missing_reports(landed, reduce(DataFrame.unionByName, cleaned))


def audit_report_arithmetic(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Amounts of cleaned reports that contradict the other amounts of their row."""
    return reduce(DataFrame.unionByName, [checks.audit_arithmetic(_clean(spark, base, topic, clean_root), topic)
                                          for topic in REPORT_TOPICS])


def budget_amendments(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Budget lines that a city raised or cut during the fiscal year."""
    return over_time.budget_amendments(_clean(spark, base, "budget_expense", clean_root))


def recurring_activities(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Programs that a city funds again in successive yearly reports."""
    return over_time.recurring_activities(_clean(spark, base, "local_activities", clean_root))


def vacant_health_posts(spark: SparkSession, base: str, clean_root: str | None = None) -> DataFrame:
    """Health posts that stay vacant, per fiscal year, province and post."""
    return over_time.vacant_posts(_clean(spark, base, "health_employee_details", clean_root), _t(spark, base).municipalities)


# ------------------------------------------------------------------ labels


# ------------------------------------------------------------------ harvest


def extract_dataset_cards(spark: SparkSession, base: str) -> DataFrame:
    """Dataset cards of the fetched listing pages."""
    return harvest.extract_dataset_cards(_t(spark, base).portal_pages)


def extract_resource_links(spark: SparkSession, base: str) -> DataFrame:
    """Spreadsheet resources of the fetched dataset pages."""
    return harvest.extract_resource_links(_t(spark, base).portal_pages)


def extract_api_links(spark: SparkSession, base: str) -> DataFrame:
    """API links of every resource block."""
    return harvest.extract_api_links(_t(spark, base).portal_pages)


def classify_resource_titles(spark: SparkSession, base: str) -> DataFrame:
    """Topic of each harvested resource title by template similarity."""
    t = _t(spark, base)
    return harvest.classify_resource_titles(harvest.extract_resource_links(t.portal_pages), t.title_templates)


def fiscal_year_from_titles(spark: SparkSession, base: str) -> DataFrame:
    """Fiscal years written inside dataset and resource titles."""
    t = _t(spark, base)
    titles = harvest.extract_dataset_cards(t.portal_pages).select("title").unionByName(
        harvest.extract_resource_links(t.portal_pages).select("title"))
    return harvest.fiscal_year_from_titles(titles)


def _routed(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    # Stored: the links are read several times below, and each page is decoded once.
    links = stored(harvest.extract_resource_links(t.portal_pages), "resource-links")
    classified = harvest.classify_resource_titles(links, t.title_templates)
    return harvest.route_resources(links, classified, t.title_templates, t.municipalities)


def route_resources(spark: SparkSession, base: str) -> DataFrame:
    """City, topic, year and landing path of every harvested link, or why it is skipped."""
    return _routed(spark, base).select("page_id", "title", "url", "city", "topic", "fiscal_year",
                                       "target_path", "skip_reason")


def harvest_manifest(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Files to fetch, one per landing path, newest crawl winning.

    They are recorded in the table ``manifest`` below ``out_root``, and titles that lead
    to no file in ``skipped``, with the reason.  A rerun over the same pages adds nothing.
    """
    out = out_root or run_folder(spark, "harvest")
    routed = stored(_routed(spark, base), "routed-resources")
    manifest = stored(harvest.harvest_manifest(routed), "harvest-manifest")
    record(manifest, f"{out}/manifest")
    record(routed.where("skip_reason is not null").select("portal", "title", "skip_reason").distinct(), f"{out}/skipped")
    return manifest


def harvest_skip_report(spark: SparkSession, base: str) -> DataFrame:
    """Skipped harvested links per portal and reason."""
    return harvest.harvest_skip_report(_routed(spark, base))


def recently_modified_datasets(spark: SparkSession, base: str, cutoff: str = "2024-01-01",
                               titles: Sequence[str] | None = None) -> DataFrame:
    """Wanted datasets changed after a cutoff date."""
    t = _t(spark, base)
    wanted = t.title_templates.select("title") if titles is None else spark.createDataFrame(
        [(x,) for x in titles], "title string")
    return harvest.recently_modified_datasets(harvest.extract_dataset_cards(t.portal_pages), wanted, cutoff)


def portal_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per portal, what its latest listing crawl showed."""
    t = _t(spark, base)
    return harvest.portal_freshness(harvest.extract_dataset_cards(t.portal_pages), t.portal_pages)


def portal_changes(spark: SparkSession, base: str) -> DataFrame:
    """Datasets added, modified or withdrawn between a portal's successive crawls."""
    return over_time.portal_changes(stored(harvest.extract_dataset_cards(_t(spark, base).portal_pages), "dataset-cards"))


# ------------------------------------------------------------------ requests


def throttle_requests(spark: SparkSession, base: str, capacity: float = 35, rate: float = 1,
                      block: float = 15) -> DataFrame:
    """Rate-limit decision for every request event."""
    return throttle.throttle_requests(_t(spark, base).api_requests, capacity, rate, block).drop("sets_block")


def blocked_clients_report(spark: SparkSession, base: str) -> DataFrame:
    """Per client: admitted, rejected and blocked counts."""
    return throttle.blocked_clients_report(throttle.throttle_requests(_t(spark, base).api_requests))


def route_usage_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Daily API usage by route, requested city and language."""
    return requests.route_usage_by_city(_t(spark, base).api_requests)


def approx_distinct_clients_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct clients per day and route."""
    return requests.approx_distinct_clients_per_day(_t(spark, base).api_requests)
