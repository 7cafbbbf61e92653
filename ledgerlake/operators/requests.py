"""Usage analytics over the report API request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import REPORT_TOPICS
from ledgerlake.sources.tables import as_instant


def query_value(query: Column, key: str) -> Column:
    """Value of the first ``key=value`` pair of an ``&``-separated query string."""
    pairs = F.split(query, "&")
    hits = F.filter(pairs, lambda p: F.substring_index(p, "=", 1) == F.lit(key))
    first = F.try_element_at(hits, F.lit(1))
    return F.when(first.contains("="), F.substring(first, len(key) + 2, 1 << 30))


def route_usage_by_city(requests: DataFrame) -> DataFrame:
    """Daily GET usage of report routes by requested city and language."""
    events = requests.select("event_id", "client_ip", "ts", "method", "route", "query").distinct().where(
        F.col("route").startswith("/api/") & (F.col("method") == "GET")
    )
    return events.select(
        F.to_date("ts").alias("day"), "route",
        query_value(F.col("query"), "city").alias("city"),
        query_value(F.col("query"), "lang").alias("lang"),
        "client_ip",
    ).groupBy("day", "route", "city", "lang").agg(
        F.count("*").alias("n_requests"), F.countDistinct("client_ip").alias("n_clients")
    )


def unmet_requests(requests: DataFrame, reports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reports that API users ask for and ``reports`` lacks, with the file of ``manifest`` that would fill the gap.

    A request without a year asks for any year, so it is unmet only if the city has no
    report of that topic at all.  Requests without a city are left out.  Cities and
    years stay as asked, misspelled ones too.
    """
    wanted = ["topic", "city", "fiscal_year"]
    asked = requests.where((F.col("method") == "GET") & F.col("route").isin(*[f"/api/{t}" for t in REPORT_TOPICS])).select(
        "event_id", "client_ip", as_instant("ts").alias("ts"), F.substring_index("route", "/", -1).alias("topic"),
        query_value(F.col("query"), "city").alias("city"), query_value(F.col("query"), "year").alias("fiscal_year"),
    ).where("city is not null").distinct()
    # One row per client first, so that a report everybody asks for is no hot group.
    demand = asked.groupBy(*wanted, "client_ip").agg(F.count("*").alias("n"), F.max("ts").alias("ts")).groupBy(*wanted).agg(
        F.sum("n").alias("n_requests"), F.count("*").alias("n_clients"), F.max("ts").alias("last_asked"))
    held = reports.select("topic", "city", F.col("fiscal_year").alias("held_year")).distinct()
    unmet = demand.join(held, (demand["topic"] == held["topic"]) & (demand["city"] == held["city"]) & (
        F.col("fiscal_year").isNull() | (F.col("fiscal_year") == F.col("held_year"))), "left_anti")
    newest = F.min(F.struct((-F.unix_micros(F.col("fetched_at").cast("timestamp"))).alias("age"), "target_path", "url"))
    return unmet.join(manifest.groupBy(*wanted).agg(newest["url"].alias("portal_url")), wanted, "left").select(
        *wanted, "n_requests", "n_clients", "last_asked", "portal_url")


def approx_distinct_clients_per_day(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per UTC day and route."""
    return requests.groupBy(F.to_date("ts").alias("day"), "route").agg(
        F.approx_count_distinct("client_ip", rsd).cast("double").alias("approx_clients")
    )
